"""Broadcast per-bin Bloom filters in slices, so no process has to hold them all in memory.

The driver broadcasts the filters one slice at a time. Spark stores each broadcast as a file on the
executor, and workers memory-map these files instead of loading them: a lookup touches one page, and
workers on the same machine share the pages, which the operating system may evict at any time.
"""

import mmap
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landtally.llm import bloom
from landtally.llm.tallies import hash_bins

SLICE_BYTES = 32 << 20

# Marks the start of the filter cells in a broadcast file.
_CELLS_MARKER = b"<cells>\0"


@dataclass(frozen=True)
class BroadcastFilter:
    """Broadcast filter slices, with each bin's slice index (-1 if empty), cell offset and count."""

    slices: tuple[Broadcast, ...]
    slice_of_bin: np.ndarray
    first_cells: np.ndarray
    cell_counts: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level in its bin's Bloom filter."""
        levels = np.zeros(len(keys), np.uint8)
        bins = hash_bins(keys, len(self.slice_of_bin))
        slice_ids = self.slice_of_bin[bins]
        order = np.argsort(slice_ids, kind="stable")
        bounds = np.searchsorted(slice_ids[order], np.arange(len(self.slices) + 1))
        for slice_id in np.flatnonzero(np.diff(bounds)):
            key_indices = order[bounds[slice_id] : bounds[slice_id + 1]]
            spans = (
                self.first_cells[bins[key_indices]],
                self.cell_counts[bins[key_indices]],
            )
            levels[key_indices] = bloom.read_levels(
                self._cells[slice_id], keys[key_indices], spans
            )
        return levels

    @cached_property
    def _cells(self) -> list[np.ndarray]:
        return [_memory_map_cells(filter_slice) for filter_slice in self.slices]


def broadcast_filter(
    filters: DataFrame, n_bins: int, slice_bytes: int = SLICE_BYTES
) -> BroadcastFilter:
    """Broadcast a materialized table of ``bin`` and ``cells``. A bin never spans multiple slices."""
    broadcast = filters.sparkSession.sparkContext.broadcast
    slice_of_bin = np.full(n_bins, -1, np.int32)
    first_cells = np.zeros(n_bins, np.uint32)
    cell_counts = np.zeros(n_bins, np.uint32)
    slices, buffer = [], bytearray()
    for bin_id, cells in filters.select("bin", "cells").toLocalIterator(
        prefetchPartitions=True
    ):
        if buffer and len(buffer) + len(cells) > slice_bytes:
            slices.append(broadcast(_CELLS_MARKER + buffer))
            buffer = bytearray()
        slice_of_bin[bin_id] = len(slices)
        first_cells[bin_id], cell_counts[bin_id] = len(buffer) // 8, len(cells) // 8
        buffer += cells
    slices.append(broadcast(_CELLS_MARKER + buffer))
    return BroadcastFilter(tuple(slices), slice_of_bin, first_cells, cell_counts)


def _memory_map_cells(filter_slice: Broadcast) -> np.ndarray:
    # With local disk encryption enabled, workers receive the broadcast value instead of a file.
    if path := getattr(filter_slice, "_path", None):
        with open(path, "rb") as file:
            content = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    else:
        content = filter_slice.value
    offset = content.find(_CELLS_MARKER) + len(_CELLS_MARKER)
    return np.frombuffer(content, np.uint64, (len(content) - offset) // 8, offset)
