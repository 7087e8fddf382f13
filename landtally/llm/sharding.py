"""Split a corpus into size-balanced shards using a fixed set of virtual slots.

Each record is permanently hashed to one of thousands of slots, and a persisted slot map assigns
slots to shards. Resharding updates the map from the per-slot byte counts it stores: no record is
rehashed, and slots move only when necessary.

    <path>/records/shard=<n>/   records partitioned by initial shard, ordered by ``position``
    <path>/schema.json          the record schema
    <path>/maps/<version>.json  slot maps; version 1 is written last and commits the store
"""

import json
import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from landtally.llm.documents import (
    document_id,
    scratch_name,
    deterministic_uniform,
    normalised_text,
)
from landtally.llm.slot_map import UNASSIGNED, SlotMap, publish_slot_map, read_slot_map
from landtally.llm.tables import materialize
from landtally.storage import files
from landtally.storage.sizes import split_bytes

RECORD_OVERHEAD_BYTES = 16

# Maximum size of a group of identical texts, as a fraction of a shard, before it is salted by id.
# Each threshold is tried only if the previous one leaves the shards unbalanced.
_GROUP_SHARES = (math.inf, 1 / 2, 1 / 100)


@dataclass(frozen=True)
class SlotLayout:
    """A store's fixed number of ``slots`` and its allowed shard skew, as a fraction of mean size."""

    slots: int = 8192
    tolerance: float = 0.01


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text length plus a fixed overhead."""
    text_bytes = zeroifnull(octet_length(col("text").cast("string")))
    return (text_bytes.cast("long") + RECORD_OVERHEAD_BYTES).alias("size")


def write_shards(
    documents: DataFrame, path: str, n_shards: int, layout: SlotLayout = SlotLayout()
) -> SlotMap:
    """Write all rows to a new store of ``n_shards`` shards, balanced by :func:`record_size`.

    Adds ``virtual_slot``, ``position`` (zero-based and contiguous within each shard) and ``shard``,
    replacing columns of the same names. Identical texts share a slot and therefore a shard, unless
    their group is too large for balanced shards, in which case it is salted by document id.

    Null texts are preserved and sized as empty. Texts are never split, so shard sizes may differ by
    the size of the largest record. Rows with the same text and id, including null ids, get adjacent
    positions. An empty input produces empty shards. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    text_hash = xxhash64(normalised_text())
    record_sizes = documents.select(
        document_id(), text_hash.alias("text_hash"), record_size()
    )
    record_sizes = materialize(record_sizes, "record-sizes")
    slot_map = _build_initial_slot_map(record_sizes, n_shards, layout)

    # Divide each shard into files of about one input split so it is sorted and written in parallel.
    file_col = scratch_name("file")
    offset_col = scratch_name("start")
    slot_fraction = deterministic_uniform(document_id(), lit("file"))
    slot_start = _lookup_by_slot(slot_map.starts(slot_map.slot_bytes))
    file_index = floor(
        (slot_start + slot_fraction * _lookup_by_slot(slot_map.slot_bytes))
        / split_bytes(spark)
    )

    cumulative_rows = F.sum("count").over(Window.partitionBy("shard").orderBy(file_col))
    file_offsets = (
        _add_slot_and_shard(record_sizes, col("text_hash"), slot_map)
        .groupBy("shard", file_index.alias(file_col))
        .count()
        .select("shard", file_col, (cumulative_rows - col("count")).alias(offset_col))
    )
    file_window = Window.partitionBy("shard", file_col).orderBy(
        "virtual_slot", slot_fraction, text_hash
    )
    records = (
        _add_slot_and_shard(
            documents.drop("virtual_slot", "position", "shard"), text_hash, slot_map
        )
        .withColumn(file_col, file_index)
        .withColumn("position", row_number().over(file_window) - 1)
        .join(file_offsets, ["shard", file_col], "left")
        .withColumn("position", col(offset_col) + col("position"))
        .drop(file_col, offset_col)
    )
    records.write.partitionBy("shard").parquet(f"{path}/records", compression="zstd")
    files.publish_text(spark, f"{path}/schema.json", records.schema.json())
    publish_slot_map(spark, f"{path}/maps", slot_map)
    return slot_map


def rebalance_shards(
    spark: SparkSession,
    path: str,
    n_shards: int,
    tolerance: float = SlotLayout.tolerance,
) -> SlotMap:
    """Publish a new slot map version for ``n_shards`` shards without rewriting any records.

    A node with a local copy of a shard only needs to fetch the ``moved_slots`` assigned to it.
    """
    slot_map = read_slot_map(spark, f"{path}/maps").rebalanced(n_shards, tolerance)
    publish_slot_map(spark, f"{path}/maps", slot_map)
    return slot_map


def read_shards(
    spark: SparkSession,
    path: str,
    shards: Collection[int] | None = None,
    version: int | None = None,
) -> DataFrame:
    """Read some or all shards, with ``shard`` and ``position`` resolved for a slot map version.

    Defaults to the latest version. Partitions with no slots of the requested shards are pruned.
    """
    initial_map, target_map = (
        read_slot_map(spark, f"{path}/maps", map_version)
        for map_version in (1, version)
    )
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/schema.json"))
    )
    records = spark.read.schema(schema).parquet(f"{path}/records")
    if shards is not None:
        slots = np.flatnonzero(np.isin(target_map.slot_shards, list(shards)))
        partitions = np.unique(np.take(initial_map.slot_shards, slots))
        records = records.where(
            col("shard").isin(partitions.tolist())
            & col("virtual_slot").isin(slots.tolist())
        )
    position_deltas = target_map.starts(target_map.slot_rows) - initial_map.starts(
        initial_map.slot_rows
    )
    return records.withColumns(
        {
            "position": col("position") + _lookup_by_slot(position_deltas),
            "shard": _lookup_by_slot(target_map.slot_shards).cast("int"),
        }
    )


def route_documents(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to any documents using ``slot_map``, without a shuffle."""
    return _add_slot_and_shard(documents, xxhash64(normalised_text()), slot_map)


def _build_initial_slot_map(
    record_sizes: DataFrame, n_shards: int, layout: SlotLayout
) -> SlotMap:
    if min(n_shards, layout.slots) < 1:
        raise ValueError("There must be at least one shard and one slot")
    total_bytes, max_record_bytes = record_sizes.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    group_sizes = record_sizes.groupBy("text_hash").agg(F.sum("size").alias("size"))
    for max_share in _GROUP_SHARES:
        # Safe to collect: fewer than n_shards / max_share groups can exceed the threshold.
        skewed_groups = group_sizes.where(
            col("size") > max_share * total_bytes / n_shards
        )
        skewed_hashes = (
            sorted(row.text_hash for row in skewed_groups.collect())
            if max_share < math.inf
            else []
        )
        slot_loads = np.zeros((2, layout.slots), np.int64)
        by_slot = record_sizes.groupBy(
            _virtual_slot(col("text_hash"), skewed_hashes, layout.slots)
        )
        for slot, *load in by_slot.agg(F.sum("size"), count("*")).collect():
            slot_loads[:, slot] = load
        unassigned_map = SlotMap(
            0,
            n_shards,
            [UNASSIGNED] * layout.slots,
            *slot_loads.tolist(),
            skewed_hashes,
        )
        slot_map = unassigned_map.rebalanced(n_shards, layout.tolerance)
        if np.ptp(slot_map.shard_bytes()) <= max(
            max_record_bytes, layout.tolerance * total_bytes / n_shards
        ):
            break
    return slot_map


def _add_slot_and_shard(
    df: DataFrame, text_hash: Column, slot_map: SlotMap
) -> DataFrame:
    slot = _virtual_slot(text_hash, slot_map.spread_texts, len(slot_map.slot_shards))
    shard = _lookup_by_slot(slot_map.slot_shards).cast("int")
    return df.withColumn("virtual_slot", slot).withColumn("shard", shard)


def _virtual_slot(text_hash: Column, skewed_hashes: list[int], n_slots: int) -> Column:
    salted_hash = xxhash64(text_hash, document_id())
    record_hash = when(text_hash.isin(skewed_hashes), salted_hash).otherwise(text_hash)
    return pmod(record_hash, n_slots).cast("int")


def _lookup_by_slot(values: Iterable[int]) -> Column:
    """Index ``values`` by each row's ``virtual_slot``. Spark constant-folds the lookup array."""
    lookup_array = split(lit(",".join(map(str, values))), ",").cast("array<long>")
    return lookup_array[col("virtual_slot")]
