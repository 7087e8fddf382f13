"""Vectorised tokenisation, hashing and binary packing for Arrow batches."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

CHUNK_BYTES = 1 << 20

_HASH_BATCH_SIZE = 1 << 14
_WHITE_SPACE = re.compile(rb"\s")
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, each word's row index (``owners``) and the count per text.

    The first ``repeated`` words are overlap from an earlier chunk and are excluded from ``counts``.
    """

    values: pa.Array
    owners: np.ndarray
    counts: np.ndarray
    repeated: int = 0


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    values = token_lists.flatten()
    is_word = pc.not_equal(values, "")
    row_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return WordBatch(
        values.filter(is_word),
        row_indices,
        np.bincount(row_indices, minlength=len(texts)),
    )


def iter_text_chunks(texts: pa.Array, size: int | None = None) -> Iterator[pa.Array]:
    """Yield zero-copy chunks of a batch, about ``size`` bytes each, split at word boundaries.

    At least one chunk is yielded. Each has one value per text: the part of that text within the
    chunk, which may be empty.
    """
    data, offsets = raw_bytes(texts)
    stop = None
    while stop != len(data):
        start = stop or 0
        min_stop = min(start + (size or CHUNK_BYTES), len(data))
        text_end = offsets[np.searchsorted(offsets, min_stop)]
        space_match = _WHITE_SPACE.search(data.data, min_stop, text_end)
        stop = space_match.start() if space_match else text_end
        buffers = [None, pa.py_buffer(offsets.clip(start, stop)), pa.py_buffer(data)]
        yield pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
            pa.string()
        )


def iter_word_chunks(
    texts: pa.Array, overlap: int = 0, size: int | None = None
) -> Iterator[WordBatch]:
    """Yield the words of each :func:`iter_text_chunks` chunk, prefixed by ``overlap`` prior words.

    Every n-gram of ``overlap + 1`` words thus falls in exactly one chunk. Per-word arrays take many
    times the size of the text, so chunking bounds memory use for very long texts.
    """
    values = pa.array([], pa.string())
    row_indices = np.empty(0, np.int64)
    for chunk in map(split_words, iter_text_chunks(texts, size)):
        overlap_start = max(len(values) - overlap, 0)
        values = pa.concat_arrays([values[overlap_start:], chunk.values])
        row_indices = np.append(row_indices[overlap_start:], chunk.owners)
        yield WordBatch(
            values, row_indices, chunk.counts, len(values) - len(chunk.values)
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in a batch and the word count per text."""
    hashes, counts = zip(
        *(
            (hash_strings(chunk.values), chunk.counts)
            for chunk in iter_word_chunks(texts)
        )
    )
    return np.concatenate(hashes), sum(counts)


def sizes_to_offsets(sizes: npt.ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges ``start, start + step, ...``, with lengths given by ``sizes``."""
    offsets = sizes_to_offsets(sizes) * step
    result = np.repeat(starts - offsets[:-1], sizes)
    result += np.arange(0, offsets[-1], step)
    return result


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    numbers = (numbers ^ (numbers >> 30)) * _MULTIPLIERS[0]
    numbers = (numbers ^ (numbers >> 27)) * _MULTIPLIERS[1]
    return numbers ^ (numbers >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, computed over all its bytes in 8-byte blocks."""
    if (
        len(strings) > _HASH_BATCH_SIZE
        or len(strings) > 1
        and strings.nbytes > CHUNK_BYTES
    ):
        halves = strings[: len(strings) // 2], strings[len(strings) // 2 :]
        return np.concatenate([*map(hash_strings, halves)])
    data, offsets = raw_bytes(strings)
    block_counts = np.maximum((np.diff(offsets) + 7) >> 3, 1)
    starts = ranges(offsets[:-1], block_counts, step=8)
    remaining = np.repeat(offsets[1:], block_counts) - starts
    block_values = (
        load_uint64_prefixes(data, starts, remaining)
        + remaining.view(np.uint64) * GOLDEN_GAMMA
    )
    del starts, remaining
    return np.add.reduceat(mix64(block_values), sizes_to_offsets(block_counts)[:-1])


def load_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each span of ``data`` as a zero-padded little-endian uint64."""
    unaligned_view = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    return unaligned_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and the offsets of its values."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment of ``numbers`` into one binary value."""
    byte_offsets = np.asarray(offsets, np.int64) * numbers.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(numbers.view(np.uint8))]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack(values: pa.Array, dtype: npt.DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into numbers and segment offsets; the inverse of :func:`pack`."""
    data, offsets = raw_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
