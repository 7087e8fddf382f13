"""Versioned mapping from virtual slots to shards, with rebalancing.

A map stores a few numbers per slot and the slot count is fixed, so it stays small regardless of
corpus size. Each version is a single immutable JSON file, published atomically.
"""

import heapq
import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import SparkSession

from landtally.errors import ConcurrentWriteError
from landtally.storage import files

UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """The shard assignment, size in bytes and row count of each slot.

    A record's slot is derived from the hash of its text, or from its id if that hash is listed in
    ``spread_texts``.
    """

    version: int
    n_shards: int
    slot_shards: list[int]
    slot_bytes: list[int]
    slot_rows: list[int]
    spread_texts: list[int]

    def shard_bytes(self) -> np.ndarray:
        """Return the size of each shard in bytes."""
        return np.bincount(self.slot_shards, self.slot_bytes, self.n_shards).astype(
            np.int64
        )

    def starts(self, sizes: list[int]) -> np.ndarray:
        """Return each slot's offset in its shard: the exclusive prefix sum of ``sizes`` by shard."""
        offsets = np.zeros(len(sizes), np.int64)
        running_totals = [0] * self.n_shards
        for slot, shard in enumerate(self.slot_shards):
            offsets[slot] = running_totals[shard]
            running_totals[shard] += sizes[slot]
        return offsets

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard assignment differs from the ``previous`` version."""
        return np.flatnonzero(
            np.not_equal(self.slot_shards, previous.slot_shards)
        ).tolist()

    def rebalanced(self, n_shards: int, tolerance: float) -> "SlotMap":
        """Return the next version, balanced by bytes over ``n_shards`` shards with few slot moves.

        Unassigned slots go to the least-loaded shard, largest first. Slots then move from heavily
        loaded shards to the least-loaded one, until all loads differ by at most ``tolerance`` times
        the mean load or no move reduces the gap between two shards.
        """
        if n_shards < 1:
            raise ValueError("There must be at least one shard")
        shards = np.array(self.slot_shards)
        sizes = np.array(self.slot_bytes, np.int64)
        shards[shards >= n_shards] = UNASSIGNED
        loads = _assign_unassigned_slots(shards, sizes, n_shards)
        while move := _find_best_move(shards, sizes, loads, tolerance):
            slot, target_shard = move
            loads[shards[slot]] -= sizes[slot]
            loads[target_shard] += sizes[slot]
            shards[slot] = target_shard
        updates = {"n_shards": n_shards, "slot_shards": shards.tolist()}
        return replace(self, version=self.version + 1, **updates)


def publish_slot_map(spark: SparkSession, directory: str, slot_map: SlotMap) -> None:
    """Write a new slot map version, raising ``ConcurrentWriteError`` if it already exists."""
    try:
        files.publish_text(
            spark,
            _version_path(directory, slot_map.version),
            json.dumps(asdict(slot_map)),
        )
    except FileExistsError as error:
        raise ConcurrentWriteError(
            f"{directory} already has version {slot_map.version}"
        ) from error


def read_slot_map(
    spark: SparkSession, directory: str, version: int | None = None
) -> SlotMap:
    """Read the given slot map version, or the latest by default."""
    filenames = [
        name for name in files.list_names(spark, directory) if name.endswith(".json")
    ]
    path = _version_path(directory, version or len(filenames))
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No slot map at {path}")
    return SlotMap(**json.loads(files.read_text(spark, path)))


def _version_path(directory: str, version: int) -> str:
    return f"{directory}/{version:08d}.json"


def _assign_unassigned_slots(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Assign each unassigned slot to a shard, in place, and return the shard loads in bytes."""
    # Assign empty slots round-robin so that future records are also evenly distributed.
    empty_slots = np.flatnonzero((shards == UNASSIGNED) & (sizes == 0))
    shards[empty_slots] = empty_slots % n_shards
    unassigned_slots = np.flatnonzero(shards == UNASSIGNED)
    is_assigned = shards != UNASSIGNED
    loads = np.bincount(shards[is_assigned], sizes[is_assigned], n_shards).astype(
        np.int64
    )
    load_heap = sorted(zip(loads.tolist(), range(n_shards)))
    for slot in unassigned_slots[np.argsort(-sizes[unassigned_slots], kind="stable")]:
        shards[slot] = shard = load_heap[0][1]
        loads[shard] += sizes[slot]
        heapq.heapreplace(load_heap, (int(loads[shard]), shard))
    return loads


def _find_best_move(
    shards: np.ndarray, sizes: np.ndarray, loads: np.ndarray, tolerance: float
) -> tuple[int, int] | None:
    """Return a ``(slot, target_shard)`` move, if any. Each move lowers the sum of squared loads."""
    target_shard = int(loads.argmin())
    mean_load = loads.mean()
    for source_shard in np.argsort(-loads, kind="stable"):
        gap = loads[source_shard] - loads[target_shard]
        if gap <= tolerance * mean_load:
            break
        candidates = np.flatnonzero(
            (shards == source_shard) & (0 < sizes) & (sizes < gap)
        )
        if len(candidates):
            ideal_size = min(
                loads[source_shard] - mean_load, mean_load - loads[target_shard]
            )
            return (
                int(candidates[np.abs(sizes[candidates] - ideal_size).argmin()]),
                target_shard,
            )
    return None
