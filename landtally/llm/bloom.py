"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits each.

A count is quantised to a level, ``1 + floor(log2(count))``, and its key is inserted once for each
level up to that one. A lookup probes successive levels until the first miss, so a level can be
overestimated but never underestimated.
"""

import itertools

import numpy as np

from landtally.llm.arrays import GOLDEN_GAMMA, mix64

# All bits of an entry are in a single 64-bit cell. The false positive rate is about 1% per probe.
_BITS_PER_ENTRY = 12
_BITS_PER_PROBE = 5
_LEVEL_SALTS = np.arange(1, 65, dtype=np.uint64) * GOLDEN_GAMMA


def build_filter(
    keys: np.ndarray, counts: np.ndarray, max_bytes: int | None = None
) -> np.ndarray:
    """Build a filter from distinct 64-bit keys and their positive counts, and return its cells.

    A filter capped by ``max_bytes`` still contains every key, but has more false positives.
    """
    levels = np.frexp(counts)[1]
    n_cells = int(levels.sum()) * _BITS_PER_ENTRY // 64 + 1
    if max_bytes is not None:
        n_cells = max(min(n_cells, max_bytes // 8), 1)
    cells = np.zeros(n_cells, np.uint64)
    for level, salt in enumerate(itertools.islice(_LEVEL_SALTS, levels.max(initial=0))):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(cells, *_locate_bits(keys + salt, len(cells)))
    return cells


def read_levels(
    cells: np.ndarray,
    keys: np.ndarray,
    spans: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Return the stored level of each key, or 0 if the key is not found.

    If ``cells`` concatenates several filters, ``spans`` gives the offset and size of the filter to
    probe for each key.
    """
    offsets, sizes = spans or (
        np.full(len(keys), x, np.uint32) for x in (0, len(cells))
    )
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    for salt in _LEVEL_SALTS:
        cell_indices, masks = _locate_bits(keys[active] + salt, sizes[active])
        active = active[(cells[offsets[active] + cell_indices] & masks) == masks]
        if not len(active):
            break
        levels[active] += 1
    return levels


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Convert each level to the midpoint of the count range it represents."""
    return np.where(levels > 0, 0.75 * 2.0 ** levels.astype(np.float64) - 0.5, 0.0)


def _locate_bits(
    entries: np.ndarray, n_cells: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bit mask of each entry."""
    hashes = mix64(entries)
    masks = np.zeros_like(hashes)
    for probe in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << ((hashes >> 6 * probe) & 63)
    return ((hashes >> 32) * n_cells >> 32).astype(np.int64), masks
