"""Vectorised search for binary Golay codewords within a Hamming radius of 23-bit blocks.

Codeword ``i`` is the product of the polynomial ``i`` and the generator. Dividing a block by the
generator therefore decomposes it into a codeword and one of 2,048 remainders (syndromes). The code
is linear, so the codewords near a block are those near its syndrome, XORed with that codeword. A
single lookup table indexed by syndrome therefore covers all blocks.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from landtally.llm import arrays

# Binary Golay code parameters: length, dimension, covering radius and generator polynomial.
LENGTH = 23
DIMENSION = 12
RADIUS = 3
GENERATOR = 0b110001110101

_REMAINDER_BITS = LENGTH - DIMENSION


class CodewordMatches(NamedTuple):
    """Parallel arrays with the block index, codeword index and Hamming distance of each match."""

    owners: np.ndarray
    codewords: np.ndarray
    distances: np.ndarray


def all_codewords() -> np.ndarray:
    """Return all 4,096 codewords in index order."""
    codewords = np.zeros(1, np.uint32)
    for shift in range(DIMENSION):
        codewords = np.concatenate([codewords, codewords ^ (GENERATOR << shift)])
    return codewords


def find_nearest_codewords(blocks: np.ndarray) -> CodewordMatches:
    """Return the nearest codeword for each block, which is unique because the code is perfect."""
    return find_codewords_within(blocks, RADIUS)


def find_codewords_within(
    blocks: np.ndarray, radii: np.ndarray | int
) -> CodewordMatches:
    """Return all codewords within each block's radius, ordered by block and then by distance."""
    quotients, syndromes = _divide_by_generator(blocks)
    sorted_codewords, distances, cumulative_counts = _build_syndrome_tables()
    counts = cumulative_counts[syndromes, np.clip(radii + 1, 0, LENGTH + 1)]
    block_indices = np.repeat(np.arange(len(blocks)), counts)
    table_indices = syndromes[block_indices], arrays.ranges(
        np.zeros_like(counts), counts
    )
    codewords = sorted_codewords[table_indices] ^ quotients[block_indices]
    return CodewordMatches(
        block_indices, codewords, distances[table_indices].astype(np.int64)
    )


def _divide_by_generator(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divide the blocks by the generator polynomial and return the quotients and remainders."""
    quotients = np.zeros(len(blocks), np.int64)
    remainders = blocks.astype(np.int64)
    for shift in reversed(range(DIMENSION)):
        leading_bits = remainders >> _REMAINDER_BITS + shift
        quotients |= leading_bits << shift
        remainders ^= leading_bits * (GENERATOR << shift)
    return quotients, remainders


@cache
def _build_syndrome_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tabulate each syndrome's codewords by distance, their distances and the count below each distance."""
    codewords = all_codewords()
    shape = (1 << _REMAINDER_BITS, 1 << DIMENSION)
    sorted_codewords = np.empty(shape, np.int16)
    distances = np.empty(shape, np.uint8)
    for syndrome in range(1 << _REMAINDER_BITS):
        hamming_distances = np.bitwise_count(codewords ^ syndrome)
        sorted_codewords[syndrome] = order = np.argsort(
            hamming_distances, kind="stable"
        )
        distances[syndrome] = hamming_distances[order]
    thresholds = np.arange(LENGTH + 2, dtype=np.uint8)
    return (
        sorted_codewords,
        distances,
        np.array([np.searchsorted(row, thresholds) for row in distances]),
    )
