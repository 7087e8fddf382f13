"""Approximate statistics for large model output. Only bounded-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    isnull,
    percentile_approx,
    when,
    xxhash64,
)

from landtally.functions.labels import is_listed
from landtally.functions.numbers import is_finite
from landtally.operators.cleaning import trim_labels
from landtally.schema import SCENARIO_PARTS
from landtally.vocabulary import WORLD, WORLD_LABEL

# 2^14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# Limits the percentile rank error to 0.1 percent of the group's row count.
_PERCENTILE_ACCURACY = 1000


def estimate_series_counts(raw_facts: DataFrame) -> DataFrame:
    """Count facts exactly and estimate distinct series and runs, per variable and unit."""
    series_hash = _hash_labels(["anyregion", "item_ag", *SCENARIO_PARTS])
    run_hash = when(isnotnull("allrun"), _hash_labels(["allrun"]))
    return (
        trim_labels(raw_facts)
        .select(
            "var_id", "var_unit", series_hash.alias("series"), run_hash.alias("run")
        )
        .groupBy("var_id", "var_unit")
        .agg(
            count("*").alias("fact_rows"),
            _approx_distinct_count("series").alias("approx_series"),
            _approx_distinct_count("run").alias("approx_runs"),
        )
    )


def estimate_value_ranges(raw_facts: DataFrame) -> DataFrame:
    """Compute regional min, max and approximate percentiles per variable, unit and item."""
    keys = ["var_id", "var_unit", "item_ag"]
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    percentiles = percentile_approx(
        "value", list(probabilities.values()), _PERCENTILE_ACCURACY
    )
    return (
        trim_labels(raw_facts)
        .where(is_finite() & ~is_listed(col("anyregion"), [WORLD_LABEL, WORLD]))
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(probabilities)
            ),
            F.max("value").alias("max_value"),
        )
    )


def _hash_labels(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so also hash each column's null flag to avoid collisions.
    return xxhash64(*columns, *map(isnull, columns))


def _approx_distinct_count(column: str) -> Column:
    # An unmerged HLL sketch's estimate depends on update order. The self-union forces an estimate
    # from the registers alone, which is independent of row order, partitioning and duplicates.
    sketch = hll_sketch_agg(column, _HLL_LG_CONFIG_K)
    return hll_sketch_estimate(hll_union(sketch, sketch))
