"""Exact deduplication by a tree merge of sorted digest runs, using only Spark SQL expressions.

Each input partition is a leaf that sorts its digests into runs, one per slice of the digest space.
The leaves form a binomial tree of radix ``fan_in``: at each level, a node sends its runs to the
parent whose index has one more trailing zero digit, which merges them and keeps one entry per
text. This limits skew: even a text with a billion copies has at most ``fan_in`` entries in any
merge. Slicing keeps every run short, so the root merge is also distributed across the cluster.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    xxhash64,
)

from landtally.errors import LandtallyError
from landtally.llm.documents import SPACE, document_id, normalised_text
from landtally.llm.tables import join_lookup, materialize
from landtally.operators.joins import null_safe_join, materialize_lookup


class DigestCollisionError(LandtallyError):
    """Raised when different texts have the same SHA-256, XXH64 and length."""


def find_exact_duplicates(
    documents: DataFrame, fan_in: int = 8, run_length: int = 1024
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Exactly one row per group is kept, even among fully duplicate rows: the one
    with the longest original text, then the smallest id, nulls last. Null, empty and blank texts
    form one group. Other columns are ignored.

    Entries are merged only if their digest, secondary hash and length all match, and the full texts
    in every group are compared before returning. ``run_length`` is the target number of entries in
    a fully merged run; neither it nor ``fan_in`` affects the result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    digests = materialize(_compute_digests(documents), "digests")
    n_rows, max_leaf_id = digests.agg(count("*"), F.max("node")).first()

    runs = _build_sorted_leaf_runs(
        digests, slices=max(1, math.ceil(n_rows / run_length))
    )
    span = 1
    while span <= (max_leaf_id or 0):
        span *= fan_in
        runs = _merge_level(runs, span)
    groups = materialize(runs.select(inline_outer("run")), "copy-groups")

    _check_digest_collisions(
        documents, join_lookup(digests, groups.where("copies > 1"), ["key"], "copies")
    )
    return join_lookup(digests, groups, ["key"], "copies").select(
        col("rank.doc_id").alias("doc_id"),
        col("best.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        (col("rank.row") == col("best.row")).alias("kept"),
        lower(F.hex("key.digest")).alias("text_sha256"),
    )


def _remove_whitespace(text: Column) -> Column:
    return regexp_replace(text, f"{SPACE}+", "")


def _text_key(text: Column) -> Column:
    return struct(
        unhex(sha2(text, 256)).alias("digest"),
        xxhash64(text).alias("checksum"),
        octet_length(text).alias("size"),
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    """Compute each row's leaf id, deduplication key and rank. The lowest rank in a group is kept."""
    rank = struct(
        (-length(normalised_text())).alias("shortness"),
        col("doc_id").isNull().alias("anonymous"),
        document_id(),
        monotonically_increasing_id().alias("row"),
    )
    ranked = documents.select(
        rank.alias("rank"), _remove_whitespace(normalised_text()).alias("text")
    )
    return ranked.select(
        spark_partition_id().alias("node"), _text_key(col("text")).alias("key"), "rank"
    )


def _build_sorted_leaf_runs(digests: DataFrame, slices: int) -> DataFrame:
    entries = digests.groupBy("node", "key").agg(
        F.min("rank").alias("best"), count("*").alias("copies")
    )
    return entries.groupBy(
        "node", pmod(xxhash64("key.digest"), slices).alias("slice")
    ).agg(sort_array(collect_list(struct("key", "best", "copies"))).alias("run"))


def _merge_level(runs: DataFrame, span: int) -> DataFrame:
    """Merge the runs of each block of ``span`` consecutive leaves into the block's first node."""
    parent_node = (col("node") - col("node") % span).alias("node")
    # Spark sorts arrays with Timsort, which detects the presorted runs and only has to merge them.
    merged = runs.groupBy(parent_node, "slice").agg(
        sort_array(flatten(collect_list("run"))).alias("entries")
    )
    entries = col("entries")
    group_starts = col("heads")

    def is_group_start(index: Column) -> Column:
        return ~entries[index]["key"].eqNullSafe(get(entries, index - 1)["key"])

    def merge_group(start: Column, group_index: Column) -> Column:
        end = coalesce(get(group_starts, group_index + 1), size(entries))
        copies = F.slice(entries, start + 1, end - start)["copies"]
        total = aggregate(copies, lit(0).cast("long"), lambda acc, x: acc + x)
        return entries[start].withField("copies", total)

    return merged.withColumn(
        "heads", F.filter(sequence(lit(0), size(entries) - 1), is_group_start)
    ).select("node", "slice", transform(group_starts, merge_group).alias("run"))


def _check_digest_collisions(documents: DataFrame, duplicates: DataFrame) -> None:
    """Raise :class:`DigestCollisionError` if rows in ``duplicates`` share a key but differ in text."""
    ids = materialize_lookup(duplicates.select("rank.doc_id").distinct())
    texts = null_safe_join(
        documents.select(document_id(), normalised_text()), ids, ["doc_id"], "left_semi"
    )
    distinct_texts = texts.select(
        _remove_whitespace(col("text")).alias("text")
    ).distinct()
    if (
        not distinct_texts.groupBy(_text_key(col("text")))
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        raise DigestCollisionError(
            "Different texts share a digest; no document was dropped"
        )
