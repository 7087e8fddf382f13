"""Detect duplicate keys, duplicate runs, and totals with missing or double-counted members."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from landtally.functions.numbers import finite_or_null, strict_sum
from landtally.operators.joins import (
    broadcast_if_measured_small,
    broadcast_if_small,
    null_safe_join,
)
from landtally.operators.rules import Rulebook, recode_facts
from landtally.schema import (
    FACT_COLUMNS,
    FACT_KEY,
    REPORT_KEY,
    SCENARIO_PARTS,
    exclude_columns,
)
from landtally.storage.workspace import checkpoint

_RUN_CONTENT_COLUMNS = exclude_columns(FACT_COLUMNS, *SCENARIO_PARTS)


def duplicate_report_keys(report: DataFrame) -> DataFrame:
    """Return the duplicate keys in a single model's report, with the range of their values."""
    return (
        report.groupBy(*exclude_columns(REPORT_KEY, "model"))
        .agg(
            F.count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_values"),
            F.min(finite_or_null()).alias("min_value"),
            F.max(finite_or_null()).alias("max_value"),
        )
        .where(col("row_count") > 1)
    )


def suspect_totals(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return totals with a missing or double-counted member, mixed runs or a null input."""
    sum_rulebook = rulebook.summed()
    expected_counts_df = sum_rulebook.rules.groupBy("rule_name").agg(
        F.count("*").alias("members_expected")
    )
    metrics = {
        "members_found": count_distinct("rule_id"),
        "source_rows": F.count("*"),
        "runs": count_distinct("allrun") + F.max(isnull("allrun").cast("long")),
        "null_values": count_if(isnull("value")),
    }
    is_suspect = (
        (col("members_found") < col("members_expected"))
        | (col("source_rows") > col("members_found"))
        | (col("runs") > 1)
        | (col("null_values") > 0)
    )
    return (
        recode_facts(facts, sum_rulebook)
        .groupBy("rule_name", *FACT_KEY)
        .agg(
            strict_sum().alias("value"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .join(broadcast_if_small(expected_counts_df), "rule_name")
        .where(is_suspect)
        .select("rule_name", *FACT_COLUMNS, "members_expected", *metrics)
    )


def find_identical_runs(facts: DataFrame) -> DataFrame:
    """Return runs with the same facts as another, counting duplicates but not scenario labels.

    Runs are grouped by the sum of their row hashes, which avoids shuffling the facts. Only runs
    with the same sum are then compared row by row. If that reveals a hash collision, the search
    is retried with a new seed, so the result is exact.
    """
    contents = facts.where(isnotnull("allrun")).select("allrun", *_RUN_CONTENT_COLUMNS)
    candidates = (checkpoint(_runs_sharing_a_hash(contents, seed)) for seed in count())
    return next(
        groups for groups in candidates if _groups_are_identical(contents, groups)
    )


def _runs_sharing_a_hash(contents: DataFrame, seed: int) -> DataFrame:
    # xxhash64 skips nulls, so hash the null flags too. Adding 0.0 normalises -0.0 to 0.0.
    row_hash = xxhash64(
        lit(seed), *_RUN_CONTENT_COLUMNS, *map(isnull, _RUN_CONTENT_COLUMNS)
    )
    run_hashes_df = checkpoint(
        contents.withColumn("value", col("value") + 0.0)
        .select("allrun", row_hash.cast("decimal(28, 0)").alias("row_hash"))
        .groupBy("allrun")
        .agg(F.sum("row_hash").alias("run_hash"), F.count("*").alias("fact_rows"))
    )
    fingerprint_columns = ["run_hash", "fact_rows"]
    groups = run_hashes_df.groupBy(*fingerprint_columns).agg(
        F.min("allrun").alias("first_run"), F.count("*").alias("group_size")
    )
    return null_safe_join(
        run_hashes_df, groups.where(col("group_size") > 1), fingerprint_columns
    ).select("allrun", "first_run", "group_size", "fact_rows")


def _groups_are_identical(contents: DataFrame, groups: DataFrame) -> bool:
    """Return whether every fact occurs the same number of times in all runs of its group."""
    keys = ["first_run", "group_size", *_RUN_CONTENT_COLUMNS]
    return (
        contents.join(broadcast_if_measured_small(groups), "allrun")
        .groupBy(*keys, "allrun")
        .agg(F.count("*").alias("copies"))
        .groupBy(*keys, "copies")
        .count()
        .where(col("count") < col("group_size"))
        .isEmpty()
    )
