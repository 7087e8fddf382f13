"""Feature extraction for the quality classifier: bag of words, text statistics and metadata."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, floor, lit, log2, signum
from pyspark.sql.types import NumericType

from landtally.llm import arrays
from landtally.llm.sparse import SparseRows

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "#$%&*+<=>@\\^_`|~[]{}",
    " \t",
    "\n",
)

NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_METADATA_BUCKETS = 1 << 8
_WORD_BUCKETS = 1 << 14
# The statistics come first in the feature vector.
NUM_FEATURES = NUM_STATISTICS + _METADATA_BUCKETS + _WORD_BUCKETS

_DOC_INDEX_SHIFT = 40


def build_metadata_tags(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Build one ``name=value`` tag per column. Numeric values are bucketed on a signed log2 scale."""
    tags = []
    for name in columns:
        value = col(name)
        if isinstance(documents.select(value).schema[0].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        tags.append(concat_ws("=", lit(name), value.cast("string")))
    return array(*tags).cast("array<string>").alias("tags")


def extract_document_features(texts: pa.Array, tags: pa.Array) -> SparseRows:
    """Return one row of ``NUM_FEATURES`` features for each text and its metadata tags."""
    char_ratios = _character_class_ratios(texts)
    duplicate_line_ratio = _duplicate_line_ratio(texts)
    bag_of_words, word_statistics = _extract_word_features(texts)
    hashed_tags = (
        arrays.hash_strings(tags.flatten()),
        pc.list_parent_indices(tags).to_numpy(),
    )
    metadata = SparseRows.from_hashes([hashed_tags], len(texts), _METADATA_BUCKETS)
    statistics = np.column_stack([*char_ratios, *word_statistics, duplicate_line_ratio])
    # Most statistics are ratios near zero, so take the square root to spread them out.
    return SparseRows.side_by_side(
        SparseRows.from_dense(np.sqrt(statistics)), metadata, bag_of_words
    )


def _character_class_ratios(texts: pa.Array) -> list[np.ndarray]:
    histograms = np.zeros((len(texts), 256), np.int64)
    for data, offsets in map(arrays.raw_bytes, arrays.iter_text_chunks(texts)):
        for doc_index in np.flatnonzero(np.diff(offsets)):
            histograms[doc_index] += np.bincount(
                data[offsets[doc_index] : offsets[doc_index + 1]], minlength=256
            )
    text_bytes = np.maximum(histograms.sum(axis=1), 1)
    return [
        histograms[:, list(chars.encode())].sum(axis=1) / text_bytes
        for chars in _CHARACTER_CLASSES
    ]


def _extract_word_features(texts: pa.Array) -> tuple[SparseRows, list[np.ndarray]]:
    """Return the hashed bag of words and six word-level statistics.

    The statistics are log length, brevity, and the ratios of short words, long words, duplicate
    words and duplicate trigrams.
    """
    n_docs = len(texts)
    word_keys = []
    trigram_keys = []
    n_words, n_short, n_long = totals = np.zeros((3, n_docs), np.int64)

    def iter_hashed_chunks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words in arrays.iter_word_chunks(pc.ascii_lower(texts), overlap=2):
            hashes = arrays.hash_strings(words.values)
            doc_indices = words.owners
            bigrams = hashes[:-2] * arrays.GOLDEN_GAMMA + hashes[1:-1]
            trigrams = _pack_document_keys(
                bigrams * arrays.GOLDEN_GAMMA + hashes[2:], doc_indices[2:]
            )
            trigram_keys.append(trigrams[doc_indices[:-2] == doc_indices[2:]])

            hashes = hashes[words.repeated :]
            doc_indices = doc_indices[words.repeated :]
            word_bytes = pc.binary_length(words.values[words.repeated :]).to_numpy()
            subsets = (
                doc_indices,
                doc_indices[word_bytes <= 3],
                doc_indices[word_bytes >= 16],
            )
            totals[:] += [np.bincount(subset, minlength=n_docs) for subset in subsets]
            word_keys.append(_pack_document_keys(hashes, doc_indices))
            yield hashes, doc_indices

    bag_of_words = SparseRows.from_hashes(iter_hashed_chunks(), n_docs, _WORD_BUCKETS)
    return bag_of_words, [
        np.minimum(np.log1p(n_words) / 10, 1.0),
        20 / (20 + n_words),
        n_short / np.maximum(n_words, 1),
        n_long / np.maximum(n_words, 1),
        _duplicate_ratio(np.concatenate(word_keys), n_docs),
        _duplicate_ratio(np.concatenate(trigram_keys), n_docs),
    ]


def _duplicate_line_ratio(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    keys = _pack_document_keys(
        arrays.hash_strings(lines.flatten()), pc.list_parent_indices(lines).to_numpy()
    )
    return _duplicate_ratio(
        keys[pc.binary_length(lines.flatten()).to_numpy() > 0], len(texts)
    )


def _pack_document_keys(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Pack document indices and truncated hashes into composite keys that sort by document."""
    return doc_indices << _DOC_INDEX_SHIFT | (hashes >> 64 - _DOC_INDEX_SHIFT).astype(
        np.int64
    )


def _duplicate_ratio(keys: np.ndarray, n_docs: int) -> np.ndarray:
    """Return each document's fraction of keys that repeat an earlier one. Sorts ``keys`` in place."""
    keys.sort()
    doc_offsets = np.searchsorted(keys, np.arange(n_docs + 1) << _DOC_INDEX_SHIFT)
    n_duplicates = np.diff(
        np.searchsorted(np.flatnonzero(keys[1:] == keys[:-1]), doc_offsets)
    )
    return n_duplicates / np.maximum(np.diff(doc_offsets), 1)
