"""Frequent phrase mining with the SON algorithm (Savasere, Omiecinski and Navathe, 1995).

Documents are hash-partitioned into a few shards. A phrase that occurs ``min_count`` times overall
must, in at least one shard, reach that threshold scaled by the shard's fraction of the text.

1. Mine each shard exhaustively at its scaled support threshold. Phrases are represented by 48-bit
   hashes, which are cheap to shuffle; a collision can add a candidate but never drop one.
2. Take the union of the locally frequent phrases as the candidate set.
3. Count the candidates across all shards in a second pass, keyed by phrase text for exact counts.

With as many shards as ``min_count``, every phrase would be a candidate. The shard count therefore
stays small regardless of corpus size, and each shard is mined by many tasks, one per hash range.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    pmod,
    split,
    substr,
    substring_index,
    unhex,
    xxhash64,
)

from landtally.llm import arrays, bloom, tallies
from landtally.llm.documents import normalised_text
from landtally.llm.shared_filter import BroadcastFilter, broadcast_filter
from landtally.llm.tables import materialize
from landtally.llm.tallies import CountTables
from landtally.llm.workers import split_batches
from landtally.tasks import Batches

UNKNOWN_LANGUAGE = "und"

# Phrases never span any of these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _PHRASE_DELIMITERS,
    string.ascii_lowercase.encode() + b"." * len(_PHRASE_DELIMITERS),
)
_CHUNK_BYTES = 2 << 20
_HASH_BITS = 48
_SPARE_BITS = 64 - _HASH_BITS


@dataclass(frozen=True)
class MiningPlan:
    """Partitioning and memory settings. These do not affect the result.

    Documents are split into ``shards`` shards, and each task counts the phrases in
    ``bin_text_bytes`` of text. In the second pass, a Bloom filter of at most ``filter_bytes``
    removes most non-candidates before the shuffle. False positives are dropped during aggregation.
    """

    shards: int = 3
    bin_text_bytes: int = tallies.TEXT_BYTES_PER_BIN
    filter_bytes: int = 1 << 30


def mine_frequent_phrases(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    plan: MiningPlan = MiningPlan(),
) -> DataFrame:
    """Return, per ``lang``, each ``phrase`` of up to ``max_words`` words with ``count >= min_count``.

    Texts are ASCII-lowercased and split into segments at line breaks and at ``.,;:!?``. A phrase is
    ``words`` consecutive words of one segment, joined by spaces; overlapping occurrences all count.
    The empty phrase occurs once per word, so its count is the language's total word count.

    A null ``lang`` becomes ``und``. Null and empty texts have no words, long texts are not
    truncated, and duplicate rows are each counted. Other columns are ignored. The result is
    materialized.
    """
    if min(min_count, max_words, plan.shards) < 1 or plan.shards > 1 << _SPARE_BITS:
        raise ValueError(
            "min_count and max_words must be positive, and shards from 1 to 65,536"
        )
    # Hex-encode the language so that it forms a single word, used to prefix each phrase.
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(
        pmod(xxhash64("doc_id"), plan.shards).alias("shard"),
        concat(lit("x"), F.hex(language)).alias("tag"),
        normalised_text(),
    )
    shard_bytes = dict(
        texts.groupBy("shard").agg(F.sum(octet_length("text"))).collect()
    )
    total_bytes = max(sum(shard_bytes.values()), 1)
    min_supports = {
        shard: -(-min_count * size // total_bytes)
        for shard, size in shard_bytes.items()
    }
    n_bins = tallies.estimate_bin_count(total_bytes, plan.bin_text_bytes)
    bins_per_shard = tallies.estimate_bin_count(
        max(shard_bytes.values(), default=0), plan.bin_text_bytes
    )

    miner = _PhraseMiner(
        min_count,
        max_words,
        min_supports,
        bins_per_shard,
        n_bins,
        plan.filter_bytes // n_bins,
    )
    candidates = materialize(
        miner.unite(miner.mine_shards(texts)), "candidates", large_rows=True
    )
    phrase_counts = miner.recount(
        texts.drop("shard"), candidates, broadcast_filter(candidates, n_bins)
    )
    language_tag = substring_index("key", " ", 1)
    phrases = phrase_counts.select(
        unhex(substr(language_tag, lit(2))).cast("string").alias("lang"),
        substr("key", length(language_tag) + 2).alias("phrase"),
        (F.size(split("key", " ")) - 1).alias("words"),
        "count",
    )
    return materialize(phrases, "frequent-phrases")


@dataclass(frozen=True)
class _PhraseMiner:
    """The three SON steps. Local mining uses ``ranges`` bins per shard; the rest use ``n_bins``."""

    min_count: int
    max_words: int
    supports: dict[int, int]
    ranges: int
    n_bins: int
    filter_bytes_per_bin: int

    def mine_shards(self, texts: DataFrame) -> DataFrame:
        """Return the packed ``hashes`` of locally frequent phrases, keyed by second-pass ``bin``."""

        def count_hashes(batches: Batches) -> CountTables:
            for batch in split_batches(batches):
                for shard in batch["shard"].unique().to_pylist():
                    shard_batch = batch.filter(pc.equal(batch["shard"], shard))
                    for phrases, counts in _count_phrases(shard_batch, self.max_words):
                        keys = (
                            _hash_phrases(phrases) >> _SPARE_BITS | shard << _HASH_BITS
                        )
                        yield tallies.make_count_table(keys, counts)

        def assign_bins(keys: pa.Array) -> np.ndarray:
            shards = (keys.to_numpy() >> _HASH_BITS).astype(np.int32)
            hashes = keys.to_numpy() << _SPARE_BITS
            return shards * self.ranges + tallies.hash_bins(hashes, self.ranges)

        def filter_frequent(
            group_key: tuple[pa.Scalar, ...], partial_counts: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            totals = tallies.merge_counts(tallies.open_parcels(partial_counts))
            min_support = self.supports[group_key[0].as_py() // self.ranges]
            hashes = (
                totals["key"].to_numpy()[totals["count"].to_numpy() >= min_support]
                << _SPARE_BITS
            )
            bins, sizes = np.unique(
                tallies.hash_bins(hashes, self.n_bins), return_counts=True
            )
            packed = arrays.pack(hashes, arrays.sizes_to_offsets(sizes))
            yield pa.record_batch({"bin": bins, "hashes": packed})

        n_bins = self.ranges * (max(self.supports, default=0) + 1)
        partial_counts = tallies.shuffle_counts_to_bins(
            texts, count_hashes, assign_bins, n_bins
        )
        return partial_counts.groupBy("bin").applyInArrow(
            filter_frequent, "bin int, hashes binary"
        )

    def unite(self, locally_frequent: DataFrame) -> DataFrame:
        """Deduplicate the candidate ``hashes`` per ``bin`` and build their Bloom filter ``cells``."""

        def merge_candidates(group: pa.Table) -> pa.Table:
            all_hashes = arrays.unpack(group["hashes"].combine_chunks(), np.uint64)[0]
            hashes = np.unique_counts(all_hashes).values
            cells = bloom.build_filter(
                hashes, np.ones(len(hashes)), self.filter_bytes_per_bin
            )
            packed = {"hashes": [hashes.tobytes()], "cells": [cells.tobytes()]}
            return pa.table({"bin": group["bin"][:1], **packed})

        by_bin = locally_frequent.groupBy("bin")
        return by_bin.applyInArrow(
            merge_candidates, "bin int, hashes binary, cells binary"
        )

    def recount(
        self, texts: DataFrame, candidates: DataFrame, bloom_filter: BroadcastFilter
    ) -> DataFrame:
        """Return the ``key`` and exact ``count`` of each globally frequent candidate."""

        def count_candidates(batches: Batches) -> CountTables:
            for batch in split_batches(batches):
                for phrases, counts in _count_phrases(batch, self.max_words):
                    yield tallies.make_count_table(phrases, counts).filter(
                        bloom_filter.levels(_hash_phrases(phrases)) > 0
                    )

        def assign_bins(phrases: pa.Array) -> np.ndarray:
            return tallies.hash_bins(_hash_phrases(phrases), self.n_bins)

        def aggregate_bin(
            partial_counts: pa.Table, bin_candidates: pa.Table
        ) -> pa.Table:
            candidate_hashes = pa.array(
                arrays.unpack(bin_candidates["hashes"].combine_chunks(), np.uint64)[0]
            )
            entries = pa.concat_tables(
                tallies.open_parcels(partial_counts.to_batches())
            )
            hashes = pa.chunked_array(map(_hash_phrases, entries["key"].chunks))
            totals = tallies.merge_counts(
                [entries.filter(pc.is_in(hashes, candidate_hashes))]
            )
            return totals.filter(pc.greater_equal(totals["count"], self.min_count))

        partial_counts = tallies.shuffle_counts_to_bins(
            texts, count_candidates, assign_bins, self.n_bins
        )
        binned_candidates = candidates.select("bin", "hashes").repartitionById(
            self.n_bins, col("bin")
        )
        cogrouped = partial_counts.groupBy("bin").cogroup(
            binned_candidates.groupBy("bin")
        )
        return cogrouped.applyInArrow(aggregate_bin, "key string, count long")


def _hash_phrases(phrases: pa.Array) -> np.ndarray:
    return arrays.hash_strings(phrases) >> _SPARE_BITS << _SPARE_BITS


def _count_phrases(
    batch: pa.RecordBatch, max_words: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the distinct phrases and their counts for each text chunk and phrase length.

    Each phrase is dictionary-encoded as a (prefix id, last word id) pair, so strings are built
    only for distinct phrases.
    """
    data, offsets = arrays.raw_bytes(batch["text"])
    normalised = arrays.pack(
        np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8), offsets
    )
    with_delimiter_tokens = pc.replace_substring(
        normalised.view(pa.string()), ".", " . "
    )
    tags = batch["tag"].cast(pa.string()).dictionary_encode()
    for words in arrays.iter_word_chunks(
        with_delimiter_tokens, max_words - 1, _CHUNK_BYTES
    ):
        encoded = words.values.dictionary_encode()
        vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        is_word = pc.not_equal(words.values, ".").to_numpy(zero_copy_only=False)
        has_next_word = np.append(
            is_word[1:] & (words.owners[1:] == words.owners[:-1]), False
        )
        ends = np.flatnonzero(is_word)
        phrases = tags.dictionary
        phrase_ids = tags.indices.to_numpy()[words.owners[ends]]
        yield phrases, np.bincount(
            phrase_ids[ends >= words.repeated], minlength=len(phrases)
        )
        for _ in range(max_words):
            pair_keys = phrase_ids.astype(np.int64) << 32 | word_ids[ends]
            pairs = pa.array(pair_keys).dictionary_encode()
            prefix_ids, last_word_ids = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
            parts = phrases.take(prefix_ids), vocabulary.take(last_word_ids)
            phrases = pc.binary_join_element_wise(*parts, " ")
            phrase_ids = pairs.indices.to_numpy()
            yield phrases, np.bincount(
                phrase_ids[ends >= words.repeated], minlength=len(phrases)
            )
            phrase_ids = phrase_ids[has_next_word[ends]]
            ends = ends[has_next_word[ends]] + 1
