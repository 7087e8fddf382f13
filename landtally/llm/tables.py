"""Materialized intermediate tables and a skew-resistant lookup join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from landtally.storage.workspace import work_folder

BROADCAST_KEYS = 1 << 15

# Parquet buffers at least 100 rows by default, which is too many when each row is megabytes.
LARGE_ROW_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def materialize(rows: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet in the shared workspace and reading it back."""
    spark = rows.sparkSession
    path = work_folder(spark, name)
    rows.write.options(**(LARGE_ROW_OPTIONS if large_rows else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    weight_col: str,
    how: str = "inner",
    extent: tuple[int, int] | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a lookup table, handling skewed join keys.

    ``lookup_df`` must have one narrow row per key, with that key's row count in ``weight_col``. Hot
    keys, those with more than ``1 / BROADCAST_KEYS`` of the total weight, use a broadcast join, and
    there can be at most ``BROADCAST_KEYS`` of them. Only the remaining keys are shuffled. Both
    sides are read more than once and should be materialized. Pass the lookup's row count and total
    weight as ``extent`` to avoid recomputing them.
    """
    join_keys, (n_keys, total_weight) = (
        list(join_keys),
        extent or lookup_df.agg(count("*"), F.sum(weight_col)).first(),
    )
    if n_keys <= BROADCAST_KEYS:
        return rows.join(broadcast(lookup_df), join_keys, how)
    is_hot_key = col(weight_col) > total_weight / BROADCAST_KEYS
    hot_lookup_df = broadcast(lookup_df.where(is_hot_key))
    cold_lookup_df = lookup_df.where(~is_hot_key).hint("merge")
    cold_joined_df = rows.join(hot_lookup_df, join_keys, "left_anti").join(
        cold_lookup_df, join_keys, how
    )
    return rows.join(hot_lookup_df, join_keys).unionByName(cold_joined_df)
