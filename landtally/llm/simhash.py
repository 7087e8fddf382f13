"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so a large group of documents with the
same fingerprint contributes only one value to it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, struct, substring, to_json, xxhash64

from landtally.llm import arrays
from landtally.llm.anchors import find_close_pairs
from landtally.llm.components import connected_components
from landtally.llm.documents import document_key, normalised_text
from landtally.llm.tables import join_lookup, materialize
from landtally.llm.workers import make_batch_udf

_SEED = 42
# Ties on id and text are broken by this many characters of the other columns, then by their hash.
_COMPARED_CHARACTERS = 64


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``
    (the smallest id in the group) and ``group_size``. A fingerprint bit is set if it is set in more
    than half of the XXH64 hashes of the text's word shingles, after ASCII lowercasing. A text
    shorter than a shingle is treated as one shingle. Null, empty and blank texts have fingerprint
    zero, which is matched like any other. ``component_id`` is null only if every id in the group is
    null. Other columns are ignored.
    """
    return _group_near_duplicates(documents, shingle_words, max_distance).select(
        col("document.doc_id").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` group.

    The row with the smallest id is kept. Ties are broken on row content only, so the result is
    deterministic. Rows are selected by key, so the texts are shuffled at most once.
    """
    metadata_json = to_json(struct("*").dropFields("text"))
    tiebreaker = struct(
        substring(metadata_json, 1, _COMPARED_CHARACTERS), xxhash64(metadata_json)
    )
    keys_to_keep = (
        _group_near_duplicates(
            documents, shingle_words, max_distance, tiebreaker.alias("variant")
        )
        .where(col("document") == col("first"))
        .groupBy("document")
        .agg(F.min("variant").alias("variant"), (F.count("*") > 1).alias("is_repeated"))
    )
    # Use a sort-merge join: in memory these keys are many times their on-disk size, which is too
    # large to broadcast.
    keys_to_keep = materialize(keys_to_keep, "keepers").hint("merge")
    join_keys = ["document", "variant"]
    keyed_df = documents.select(document_key(), tiebreaker, struct("*")).toDF(
        *join_keys, "row"
    )
    deduped_df = keyed_df.join(
        keys_to_keep.where(~col("is_repeated")), join_keys, "left_semi"
    )
    if not (duplicate_keys := keys_to_keep.where("is_repeated")).isEmpty():
        deduped_df = deduped_df.unionByName(
            keyed_df.join(duplicate_keys, join_keys, "left_semi").dropDuplicates(
                join_keys
            )
        )
    return deduped_df.select("row.*")


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int, *extra_columns: Column
) -> DataFrame:
    """Return each row's key and fingerprint, with the smallest key and the size of its group."""
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprint = make_batch_udf(documents.sparkSession, fingerprint_batch, "long")(
        normalised_text()
    )
    fingerprints_df = documents.select(
        document_key().alias("document"),
        fingerprint.alias("fingerprint"),
        *extra_columns,
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("document").alias("first"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")

    roots_df = connected_components(
        find_close_pairs(distinct_df.select("fingerprint"), max_distance)
    )
    roots_df = roots_df.withColumnRenamed("node", "fingerprint")
    members_df = materialize(
        distinct_df.join(roots_df, "fingerprint"), "linked-fingerprints"
    )
    components_df = members_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("group_size")
    )
    matched_df = join_lookup(
        members_df.drop("first"),
        materialize(components_df, "components"),
        ["root"],
        "group_size",
    )
    unmatched_df = distinct_df.join(roots_df, "fingerprint", "left_anti").withColumn(
        "group_size", col("copies")
    )
    groups_df = materialize(
        unmatched_df.unionByName(matched_df.drop("root")), "fingerprint-groups"
    )
    return join_lookup(fingerprints_df, groups_df, ["fingerprint"], "copies")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    shingle_counts = np.zeros((len(texts), 1), np.int64)
    for shingles, text_indices in _iter_shingles(pc.ascii_lower(texts), shingle_words):
        encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded, repeat(_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        unique_indices, starts, counts = np.unique(
            text_indices, return_index=True, return_counts=True
        )
        for text_index, start, count in zip(unique_indices, starts, counts):
            bit_counts[text_index] += bits[start : start + count].sum(
                axis=0, dtype=np.int32
            )
        shingle_counts[unique_indices, 0] += counts
    return pa.array(np.packbits(bit_counts > shingle_counts // 2).view(np.int64))


def _iter_shingles(texts: pa.Array, size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield chunks of word shingles, with the index of each shingle's source text."""
    word_counts = 0
    for words in arrays.iter_word_chunks(texts, overlap=size - 1):
        word_counts += words.counts
        n_shingles = max(len(words.values) - size + 1, 0)
        shifted = (words.values[shift : shift + n_shingles] for shift in range(size))
        in_same_text = words.owners[:n_shingles] == words.owners[size - 1 :]
        shingles = pc.binary_join_element_wise(*shifted, " ")
        yield shingles.filter(in_same_text), words.owners[:n_shingles][in_same_text]
    short_indices = np.flatnonzero((0 < word_counts) & (word_counts < size))
    words = arrays.split_words(texts.take(short_indices).cast(pa.string()))
    word_lists = pa.ListArray.from_arrays(
        arrays.sizes_to_offsets(words.counts), words.values
    )
    yield pc.binary_join(word_lists, " "), short_indices
