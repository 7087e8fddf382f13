"""Count all n-grams of a corpus into a table of log-frequency Bloom filters.

Each n-gram is keyed by a 64-bit hash. The hash range is partitioned into bins, and the bin count
scales with the corpus so that a single task can build each bin's filter at any corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, length, octet_length

from landtally.llm import arrays, bloom, tallies
from landtally.llm.documents import normalised_text
from landtally.llm.tables import materialize
from landtally.llm.workers import split_batches
from landtally.tasks import Batches

WINDOW_TOKENS = 1 << 19

# Unigram keys are odd; keys of higher-order n-grams are even.
_TOKEN_BIT = np.uint64(1)
_END_OF_TEXT = arrays.GOLDEN_GAMMA | _TOKEN_BIT
_BIN_SCHEMA = "bin int, cells binary, tokens array<struct<token: long, count: long>>"


@dataclass(frozen=True)
class NgramCounts:
    """Counts of a corpus's n-grams up to length ``order``.

    ``filters`` holds the ``cells`` of each ``bin``, and ``vocabulary`` the exact ``count`` of each
    ``token`` key. ``tokens_by_level`` maps each log-frequency level to its distinct token count.
    """

    filters: DataFrame
    vocabulary: DataFrame
    n_bins: int
    order: int
    texts: int
    tokens: int
    tokens_by_level: dict[int, int]

    @property
    def distinct_tokens(self) -> int:
        """The size of the vocabulary."""
        return sum(self.tokens_by_level.values())


@dataclass(frozen=True)
class TokenWindow:
    """A window of consecutive tokens from a batch, where the first ``lead`` are context only.

    ``keys`` holds the keys of the n-grams ending at each token, one row per n-gram length.
    ``owners`` holds each token's text index, and ``firsts`` the positions where a text starts.
    """

    keys: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    lead: int


def count_ngrams(
    documents: DataFrame,
    order: int = 2,
    bin_text_bytes: int = tallies.TEXT_BYTES_PER_BIN,
) -> NgramCounts:
    """Count every n-gram of every text, with one bin per ``bin_text_bytes`` of text.

    Each text is tokenised into ASCII-lowercased words followed by an end token; a null or empty
    text has only the end token. Rows are not deduplicated, and columns other than ``text`` are
    ignored. Rare n-grams are never pruned.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = documents.select(normalised_text())
    n_texts, text_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    n_bins = tallies.estimate_bin_count(text_bytes or 0, bin_text_bytes)

    def count_partition(batches: Batches) -> tallies.CountTables:
        for batch in split_batches(batches):
            for window in iter_token_windows(batch["text"], order):
                yield tallies.make_count_table(
                    *np.unique(window.keys[:, window.lead :], return_counts=True)
                )

    partial_counts = tallies.shuffle_counts_to_bins(
        texts, count_partition, partial(tallies.hash_bins, n_bins=n_bins), n_bins
    )
    merged_bins = partial_counts.groupBy("bin").applyInArrow(_build_bin, _BIN_SCHEMA)
    bins = materialize(merged_bins, "ngram-bins", large_rows=True)
    vocabulary = bins.select(inline("tokens"))
    by_level = vocabulary.groupBy(length(F.bin("count"))).agg(
        count("*"), F.sum("count")
    )
    level_stats = by_level.collect()
    return NgramCounts(
        bins.select("bin", "cells"),
        vocabulary,
        n_bins,
        order,
        n_texts,
        tokens=sum(n_tokens for *_, n_tokens in level_stats),
        tokens_by_level={level: n_distinct for level, n_distinct, _ in level_stats},
    )


def iter_token_windows(texts: pa.Array, order: int) -> Iterator[TokenWindow]:
    """Tokenise the texts and yield windows of up to ``WINDOW_TOKENS`` new tokens each."""
    hashes, word_counts = arrays.hash_words(pc.ascii_lower(texts))
    hashes |= _TOKEN_BIT
    tokens = np.insert(hashes, np.cumsum(word_counts), _END_OF_TEXT)
    del hashes
    offsets = arrays.sizes_to_offsets(word_counts + 1)
    for new_start in range(0, len(tokens), WINDOW_TOKENS):
        start = max(new_start - (order - 1), 0)
        stop = min(new_start + WINDOW_TOKENS, len(tokens))
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        )
        text_starts = offsets[(start <= offsets) & (offsets < stop)] - start
        keys = np.tile(tokens[start:stop], (order, 1))
        for row in range(1, order):
            contexts = lag_values(keys[row - 1], text_starts, _END_OF_TEXT) + row
            keys[row] = (
                arrays.mix64(contexts * arrays.GOLDEN_GAMMA + keys[0]) & ~_TOKEN_BIT
            )
        yield TokenWindow(keys, text_indices, text_starts, new_start - start)


def lag_values(
    values: np.ndarray, text_starts: np.ndarray, fill_value: float
) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` where a text starts."""
    shifted = np.roll(values, 1)
    shifted[text_starts] = fill_value
    return shifted


def _build_bin(
    number: tuple[pa.Scalar, ...], parcels: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = tallies.merge_counts(tallies.open_parcels(parcels))
    keys = totals["key"].to_numpy()
    counts = totals["count"].to_numpy()
    is_unigram = (keys & _TOKEN_BIT).astype(bool)
    fields = [keys[is_unigram].view(np.int64), counts[is_unigram]]
    tokens = pa.StructArray.from_arrays(fields, ["token", "count"])
    yield pa.record_batch(
        {
            "bin": pa.array(number),
            "cells": [bloom.build_filter(keys, counts).tobytes()],
            "tokens": pa.ListArray.from_arrays([0, len(tokens)], tokens),
        }
    )
