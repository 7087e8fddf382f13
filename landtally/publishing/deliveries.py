"""Resolve fact deliveries to their latest versions and merge them into model output.

A fact is keyed by its nine raw labels. Its latest delivery is the one with the greatest
``computed_at``; nulls sort first, and the greatest ``delivery_id`` breaks ties. That delivery
replaces all facts with the same key, or deletes them if it is a withdrawal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from landtally.operators.columns import union_by_name
from landtally.operators.joins import broadcast_if_measured_small, null_safe_join
from landtally.schema import RAW_COLUMNS, RAW_LABELS
from landtally.storage.versioned import VersionedTable
from landtally.storage.workspace import checkpoint

# Order matters: versions are compared by these columns in turn, and the greatest is the latest.
VERSION_COLUMNS = ("computed_at", "delivery_id", "value", "withdrawn")


def get_latest_versions(
    deliveries: DataFrame,
    key_columns: Sequence[str] = RAW_LABELS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest delivery for each key, plus any extra aggregates in ``also``.

    Row order and replays do not affect the result, so earlier output can be passed back in.
    """
    latest_version = F.max(struct(*VERSION_COLUMNS)).alias("winner")
    latest_df = deliveries.groupBy(*key_columns).agg(latest_version, *also)
    return latest_df.select("*", "winner.*").drop("winner")


def apply_deliveries(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Apply the latest deliveries to the raw facts as inserts, updates and deletes."""
    latest_df = checkpoint(get_latest_versions(deliveries))
    upserts_df = latest_df.where(~col("withdrawn")).select(*RAW_COLUMNS)
    delivered_keys = broadcast_if_measured_small(latest_df.select(*RAW_LABELS))
    return null_safe_join(raw, delivered_keys, RAW_LABELS, "left_anti").unionByName(
        upserts_df
    )


class FactStore:
    """A versioned table of model output that deliveries are merged into.

    The table keeps the latest delivery of each fact, with withdrawals as tombstones. Merges are
    therefore idempotent and order-independent, and a stale version never restores a withdrawn fact.
    """

    def __init__(self, path: str, initial_facts: DataFrame):
        """Open the store at ``path``, creating it from ``initial_facts`` if it does not exist."""
        delivery_defaults = {
            "delivery_id": lit(None).cast("long"),
            "computed_at": lit(None).cast("timestamp_ntz"),
            "withdrawn": lit(False),
        }
        initial_df = initial_facts.select(*RAW_COLUMNS).withColumns(delivery_defaults)
        self.table = VersionedTable.open_or_create(path, initial_df)

    def merge(self, deliveries: DataFrame) -> None:
        """Insert, update and withdraw facts, writing only those whose latest version changes."""
        stored_df = self.table.read().where(isnotnull("delivery_id"))
        incoming_df = deliveries.select(*stored_df.columns)
        matched_df = null_safe_join(
            stored_df,
            incoming_df.select(*RAW_LABELS).distinct(),
            RAW_LABELS,
            "left_semi",
        )
        versions_df = union_by_name(
            matched_df.withColumn("stored_id", col("delivery_id")),
            incoming_df,
            fill_missing=True,
        )
        latest_df = get_latest_versions(
            versions_df, also=[F.max("stored_id").alias("stored_id")]
        )
        changed_df = latest_df.where(~col("delivery_id").eqNullSafe(col("stored_id")))
        self.table.upsert(changed_df.drop("stored_id"), RAW_LABELS)

    def facts(self) -> DataFrame:
        """Return the current facts, with ``delivery_id`` set for those that were delivered."""
        return (
            self.table.read()
            .where(~col("withdrawn"))
            .select(*RAW_COLUMNS, "delivery_id")
        )
