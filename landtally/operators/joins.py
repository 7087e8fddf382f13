"""Null-safe joins on labels, and the only two size-checked broadcast hints.

A DataFrame that exceeds its size threshold falls back to a shuffle join. All such joins here are
many-to-one or many-to-few, so adaptive query execution (AQE) can split skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from landtally.storage.sizes import estimated_bytes, measured_bytes
from landtally.storage.workspace import checkpoint

# Labels are about 20x smaller in Parquet than in memory, hence the two thresholds.
STORED_BROADCAST_BYTES = 2 << 20
MEASURED_BROADCAST_BYTES = 48 << 20


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a settings table if its stored size is within the threshold."""
    return (
        broadcast(table) if estimated_bytes(table) <= STORED_BROADCAST_BYTES else table
    )


def broadcast_if_measured_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its measured size is small enough."""
    return broadcast(df) if measured_bytes(df) <= MEASURED_BROADCAST_BYTES else df


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Checkpoint a lookup that grows with the data, and add a broadcast hint if it is small.

    AQE would also choose a broadcast join, but only after shuffling the large side as well.
    """
    return broadcast_if_measured_small(checkpoint(lookup))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null join keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(name)) for key, name in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
