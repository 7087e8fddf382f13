"""Running aggregates within groups of any size.

A window function sends a whole group to one task. Here groups are counted first, and only small
ones use a plain window. Large groups are range-partitioned into slices that are processed in
parallel, and each slice is then combined with the aggregate of the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    spark_partition_id,
    xxhash64,
)

from landtally.operators.joins import (
    broadcast_if_measured_small,
    null_safe_join,
    materialize_lookup,
)
from landtally.storage.workspace import checkpoint

WINDOW_ROWS = 200_000

# Each aggregate function, and the function that merges two partial results. Both ignore nulls.
_AGGREGATES = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (F.sum, lambda a, b: coalesce(a + b, a, b)),
}


@dataclass(frozen=True)
class Grouping:
    """A grouping by ``keys``, with the key hashes of any oversized groups in ``large``."""

    keys: Sequence[str]
    large: DataFrame | None = None

    @classmethod
    def measured(
        cls, df: DataFrame, keys: Sequence[str], limit: int = WINDOW_ROWS
    ) -> "Grouping":
        """Build a grouping by counting the rows per group. Also valid for any subset of ``df``."""
        sizes = df.groupBy(xxhash64(*keys).alias("_group")).count()
        large = checkpoint(sizes.where(col("count") > limit).select("_group"))
        return cls(
            keys, None if large.isEmpty() else broadcast_if_measured_small(large)
        )

    def with_preceding(
        self,
        df: DataFrame,
        output_col: str,
        agg: str,
        value: Column,
        order_by: Sequence[Column | str],
    ) -> DataFrame:
        """Add ``output_col``: the min, max or sum of ``value`` over preceding rows in the group.

        It is null for the first row. ``order_by`` should have no ties within a large group.
        """
        aggregate, combine = _AGGREGATES[agg]

        def agg_preceding(
            column: Column, keys: Sequence[str], by: Sequence[Column | str]
        ) -> Column:
            window = Window.partitionBy(*keys).orderBy(*by)
            return aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        if self.large is None:
            return df.withColumn(output_col, agg_preceding(value, self.keys, order_by))

        df = checkpoint(df)
        is_large = xxhash64(*self.keys) == col("_group")
        large_df = df.join(self.large, is_large, "left_semi").repartitionByRange(
            *self.keys, *order_by
        )
        sliced = checkpoint(large_df.withColumn("_slice", spark_partition_id()))
        slice_keys = [*self.keys, "_slice"]
        partials = sliced.groupBy(*slice_keys).agg(aggregate(value).alias("_carried"))
        prefixes = partials.withColumn(
            "_carried", agg_preceding(col("_carried"), self.keys, ["_slice"])
        )
        large_result = null_safe_join(
            sliced, materialize_lookup(prefixes), slice_keys
        ).withColumn(
            output_col,
            combine(col("_carried"), agg_preceding(value, slice_keys, order_by)),
        )
        small_df = df.join(self.large, is_large, "left_anti")
        small_result = small_df.withColumn(
            output_col, agg_preceding(value, self.keys, order_by)
        )
        return small_result.unionByName(large_result.drop("_slice", "_carried"))
