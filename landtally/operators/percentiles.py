"""Exact percentiles per group, for groups of any size.

Spark's ``percentile`` holds a whole group in one task. Here groups are counted first, and only
small ones are collected into arrays. Large groups use a distributed sort, and only the values at
the required ranks are kept.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from landtally.operators.joins import null_safe_join, materialize_lookup
from landtally.operators.ordering import add_row_numbers
from landtally.storage.workspace import checkpoint

MAX_COLLECTED_GROUP_ROWS = 200_000
GATHERED_TASK_ROWS = 500_000


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    count_as: str,
    max_collected_rows: int = MAX_COLLECTED_GROUP_ROWS,
) -> DataFrame:
    """Return the non-null count and one named percentile column per fraction, for each key.

    Fraction ``p`` is interpolated linearly at zero-based rank ``p * (count - 1)``.
    """
    values = checkpoint(
        rows.select(*keys, col(column).alias("_value")).dropna(subset="_value")
    )
    sizes = values.groupBy(*keys).count()
    total, max_size = (
        size or 0 for size in sizes.agg(F.sum("count"), F.max("count")).first()
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(total / GATHERED_TASK_ROWS), parallelism)

    def select_percentiles(ranked: DataFrame) -> DataFrame:
        columns = [
            _interpolate(fraction).alias(name) for name, fraction in fractions.items()
        ]
        return ranked.select(*keys, col("_count").alias(count_as), *columns)

    if max_size <= max_collected_rows:
        return select_percentiles(_rank_in_task(values, keys, num_partitions))
    large_keys = materialize_lookup(
        sizes.where(col("count") > max_collected_rows).select(*keys)
    )
    small_df = _rank_in_task(
        null_safe_join(values, large_keys, keys, "left_anti"), keys, num_partitions
    )
    large_df = _rank_across_tasks(
        null_safe_join(values, large_keys, keys, "left_semi"), keys, fractions
    )
    return select_percentiles(small_df).unionByName(select_percentiles(large_df))


def _rank_in_task(
    values: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Collect each key's values into the sorted array ``_ranked``, over ``num_partitions``."""
    partitioned = values.repartition(num_partitions, *keys) if keys else values
    return partitioned.groupBy(*keys).agg(
        count("*").alias("_count"), sort_array(collect_list("_value")).alias("_ranked")
    )


def _rank_across_tasks(
    values: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Build ``_ranked`` per key as a rank-to-value map of the ranks adjacent to each fraction."""
    numbered = add_row_numbers(values, [*keys, "_value"], "_line")
    group_stats = numbered.groupBy(*keys).agg(
        F.min("_line").alias("_first"), count("*").alias("_count")
    )
    rank = col("_line") - col("_first")
    target_ranks = [
        fn(_position(p)) for p in fractions.values() for fn in (floor, ceil)
    ]
    return (
        null_safe_join(numbered, materialize_lookup(group_stats), keys)
        .where(rank.isin(target_ranks))
        .groupBy(*keys, "_count")
        .agg(map_from_entries(collect_list(struct(rank, "_value"))).alias("_ranked"))
    )


def _position(fraction: float) -> Column:
    return (col("_count") - 1) * float(fraction)


def _interpolate(fraction: float) -> Column:
    position = _position(fraction)
    low = col("_ranked")[floor(position)]
    high = col("_ranked")[ceil(position)]
    weight = position - floor(position)
    return when(low == high, low).otherwise(low * (1 - weight) + high * weight)
