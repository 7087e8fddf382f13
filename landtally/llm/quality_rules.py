"""Rule-based quality filtering: strip per-host template lines and flag low-quality documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    regexp_replace,
    when,
)

from landtally.llm import arrays
from landtally.llm.documents import NON_SPACE, normalised_text
from landtally.llm.lines import extract_line_occurrences, remove_lines
from landtally.llm.tables import join_lookup, materialize
from landtally.llm.workers import make_batch_udf

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting template lines and rejecting documents.

    A template line occurs in more than ``line_documents`` of a host's documents, regardless of host
    size. If ``line_share`` is set, the line must also occur in more than that fraction of them.

    A document fails if it has fewer than ``min_words`` words, or if more than ``repeat_percent``
    percent of its words are in repeated trigrams. It is flagged ``depleted`` if the fraction of its
    words left after template removal is below ``min_left_share``.
    """

    line_documents: int = 10
    line_share: float | None = None
    min_words: int = 50
    repeat_percent: int = 50
    min_left_share: float = 0.5


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove template lines from every document and evaluate the quality rules.

    Returns every input row with these columns, which replace any of the same names:

    * ``text``, ``removed_lines`` and ``removed_words``: the text without its template lines, and
      how much was removed. Lines are compared after lowercasing and collapsing whitespace. In lines
      that contain a letter, numbers are normalised to 0 so that dates and counters do not affect
      matching; lines without letters must match exactly.
    * Metrics of the original text: ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``,
      the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered
      by a trigram that occurs more than once.
    * The flags ``base_failed`` and ``depleted``, and ``kept`` if neither is set.

    Null and empty texts have all-zero metrics and therefore fail. Documents with a null or empty
    ``host`` are grouped as one host. Duplicate rows count as one document and get the same flags.
    """
    occurrences = extract_line_occurrences(documents, host, _normalise_line)
    template_lines = _find_template_lines(occurrences, limits)
    lines_to_remove = join_lookup(occurrences, template_lines, ["site", "line"], "uses")

    result_type = ", ".join(f"{name} long" for name in QUALITY_METRICS)
    metrics = make_batch_udf(
        documents.sparkSession, _compute_batch_metrics, result_type
    )(normalised_text())
    with_metrics = documents.withColumns(
        {name: metrics[name] for name in QUALITY_METRICS}
    )

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > limits.repeat_percent * n_words
    rejection_flags = {
        "base_failed": (n_words < limits.min_words) | is_repetitive,
        "depleted": n_words - col("removed_words") < limits.min_left_share * n_words,
    }
    return (
        remove_lines(with_metrics, host, lines_to_remove)
        .withColumns(rejection_flags)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
    )


def _normalise_line(line: Column) -> Column:
    normalised = regexp_replace(lower(line), "[0-9]+", "0")
    return when(line.rlike(r"\p{L}"), normalised).otherwise(line)


def _find_template_lines(
    occurrences: DataFrame, limits: QualityThresholds
) -> DataFrame:
    frequent_lines = (
        occurrences.groupBy("site", "line")
        .agg(count_distinct("document").alias("documents"), count("*").alias("uses"))
        .where(col("documents") > limits.line_documents)
    )
    if limits.line_share is None:
        return materialize(frequent_lines.drop("documents"), "template-lines")
    host_counts = occurrences.groupBy("site").agg(
        count_distinct("document").alias("host_documents")
    )
    template_lines = join_lookup(
        materialize(frequent_lines, "frequent-lines"),
        materialize(host_counts, "hosts"),
        ["site"],
        "host_documents",
    ).where(col("documents") > limits.line_share * col("host_documents"))
    return materialize(template_lines.select("site", "line", "uses"), "template-lines")


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    n_dup_lines = _count_duplicate_lines(texts)
    n_words, word_chars, window_hashes = 0, 0, []
    for words in arrays.iter_word_chunks(texts, overlap=_WINDOW_WORDS - 1):
        lengths = pc.utf8_length(words.values[words.repeated :]).to_numpy()
        n_words += words.counts
        word_chars += np.diff(
            arrays.sizes_to_offsets(lengths)[arrays.sizes_to_offsets(words.counts)]
        )
        window_hashes.append(_hash_windows(words))
    window_hashes = np.concatenate(window_hashes)
    in_repeated_window = np.zeros(n_words.sum(), bool)
    for starts in _iter_duplicate_positions(window_hashes):
        in_repeated_window[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    n_repeat_words = np.diff(
        np.flatnonzero(in_repeated_window).searchsorted(
            arrays.sizes_to_offsets(n_words)
        )
    )
    n_symbols = pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(pa.int64())
    metrics = [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words]
    return pa.StructArray.from_arrays(metrics, QUALITY_METRICS)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = pc.match_substring_regex(encoded.dictionary, NON_SPACE).take(
        encoded.indices
    )
    keys = pc.list_parent_indices(lines).to_numpy() << 32 | encoded.indices.to_numpy()
    keys = np.sort(keys[has_word.to_numpy(zero_copy_only=False)])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _hash_windows(words: arrays.WordBatch) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of words, salted with the document index.

    The salt makes windows that span a document boundary unique.
    """
    word_hashes = arrays.mix64(
        arrays.hash_strings(words.values) + words.owners.view(np.uint64)
    )
    window_hashes = word_hashes
    for offset in range(1, _WINDOW_WORDS):
        window_hashes = window_hashes[:-1] * arrays.GOLDEN_GAMMA + word_hashes[offset:]
    return window_hashes


def _iter_duplicate_positions(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, in batches, the indices of the values that occur more than once."""
    order = np.argsort(values)
    for start in range(0, len(order), _POSITION_BATCH_SIZE):
        indices = order[start : start + _POSITION_BATCH_SIZE + 1]
        is_equal = np.diff(values[indices]) == 0
        yield np.append(indices[:-1][is_equal], indices[1:][is_equal])
