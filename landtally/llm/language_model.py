"""Score texts with an n-gram language model whose counts are stored in Bloom filters.

The filters are broadcast in size-bounded slices and probed map-side, so neither texts nor n-grams
are shuffled, regardless of model or corpus size. Each executor needs enough local disk for the
filters, which are at most a fifth of the size of a large training corpus.

The unigram baseline needs exact token counts. A bounded number of the most frequent tokens is
broadcast, and the few rarer tokens in each text are looked up with a join.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from landtally.llm import arrays, bloom
from landtally.llm.documents import document_id, normalised_text
from landtally.llm.ngrams import NgramCounts, lag_values, iter_token_windows
from landtally.llm.shared_filter import SLICE_BYTES, BroadcastFilter, broadcast_filter
from landtally.llm.tables import materialize
from landtally.llm.workers import split_batches
from landtally.tasks import Batches, distribute_package

_SCORE_SCHEMA = (
    "doc_id long, n_tokens double, n_known double, log_counts double, score double, "
    "rare array<long>"
)


def score_likelihood(
    documents: DataFrame,
    counts: NgramCounts,
    smoothing: float = 10.0,
    slice_bytes: int = SLICE_BYTES,
    broadcast_tokens: int = 1 << 20,
) -> DataFrame:
    """Compute the log10 probability of each text, returning one row per input row.

    * ``score`` comes from the n-gram model. Given a context seen ``h`` times, a token that
      followed it ``c`` times has probability ``(c + a * p) / (h + a)``, where ``p`` is its
      probability given the next shorter context and ``a = smoothing * (h + 1) ** 0.75`` grows like
      the number of distinct successors of a context. All of these counts come from the filters.
    * ``base_score`` is a baseline from a unigram model with add-one smoothing on exact counts.
    * ``n_tokens`` is the text's token count, and ``n_known`` counts the tokens seen in training.

    A null or empty text consists of only the end token; long texts are scored in full, in windows.
    ``doc_id`` is passed through even if null or duplicated, and other columns are ignored. If the
    training corpus was empty, every text scores 0. ``slice_bytes`` and ``broadcast_tokens`` limit
    broadcast sizes and do not affect the results.
    """
    distribute_package(documents.sparkSession)
    is_frequent = col("count") >= _find_broadcast_min_count(counts, broadcast_tokens)
    frequent = counts.vocabulary.where(is_frequent).toArrow().sort_by("token")
    unigram_denominator = counts.tokens + counts.distinct_tokens + 1
    scorer = _Scorer(
        broadcast_filter(counts.filters, counts.n_bins, slice_bytes),
        documents.sparkSession.sparkContext.broadcast(
            [x.to_numpy() for x in frequent.columns]
        ),
        counts.order,
        counts.texts,
        unigram_denominator,
        smoothing,
    )
    scored = documents.select(document_id(), normalised_text()).mapInArrow(
        scorer.score, _SCORE_SCHEMA
    )
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_token_stats = (
        scored.select("row", explode("rare").alias("token"))
        .join(counts.vocabulary.where(~is_frequent), "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    log_counts = col("log_counts") + zeroifnull("log_rare")
    return scored.join(rare_token_stats, "row", "left").select(
        "doc_id",
        col("n_tokens").cast("long"),
        (col("n_known").cast("long") + zeroifnull("n_rare")).alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(unigram_denominator)).alias(
            "base_score"
        ),
        "score",
    )


def _find_broadcast_min_count(counts: NgramCounts, max_tokens: int) -> int:
    """Return the smallest power-of-two count threshold met by at most ``max_tokens`` tokens."""
    min_level = 1
    while (
        sum(n for level, n in counts.tokens_by_level.items() if level >= min_level)
        > max_tokens
    ):
        min_level += 1
    return 1 << (min_level - 1)


@dataclass(frozen=True)
class _Scorer:
    filters: BroadcastFilter
    frequent: Broadcast
    order: int
    training_texts: int
    unigram_denominator: int
    smoothing: float

    def score(self, batches: Batches) -> Batches:
        """Return each text's score, its baseline sums over frequent tokens, and its rare tokens."""
        return map(self._score_batch, split_batches(batches))

    def _score_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        sums, rare_keys = np.zeros((5, len(batch))), []
        for window in iter_token_windows(batch["text"], self.order):
            unique_keys, inverse = np.unique(window.keys, return_inverse=True)
            levels = self.filters.levels(unique_keys)
            probs = self._smooth(bloom.levels_to_counts(levels)[inverse], window.firsts)
            token_indices, text_indices = (
                inverse[0, window.lead :],
                window.owners[window.lead :],
            )
            exact = self._frequent_counts(unique_keys.view(np.int64))[token_indices]
            # Bloom filters have no false negatives, so tokens at level 0 can skip the lookup.
            is_rare = (exact == 0) & (levels[token_indices] > 0)
            terms = (
                None,
                exact > 0,
                np.log10(exact + 1),
                np.log10(probs[window.lead :]),
                is_rare,
            )
            sums += [np.bincount(text_indices, term, len(batch)) for term in terms]
            rare_keys.append(unique_keys[token_indices[is_rare]].view(np.int64))
        offsets = arrays.sizes_to_offsets(sums[-1].astype(np.int64))
        rare_lists = pa.ListArray.from_arrays(offsets, np.concatenate(rare_keys))
        names = ["doc_id", "n_tokens", "n_known", "log_counts", "score", "rare"]
        return pa.record_batch([batch["doc_id"], *sums[:-1], rare_lists], names)

    def _frequent_counts(self, keys: np.ndarray) -> np.ndarray:
        tokens, counts = self.frequent.value
        if not len(tokens):
            return np.zeros(len(keys), np.int64)
        indices = np.searchsorted(tokens[:-1], keys)
        return counts[indices] * (tokens[indices] == keys)

    def _smooth(self, estimates: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        counts = np.minimum(estimates[0], self.unigram_denominator - 1)
        probabilities = (counts + 1) / self.unigram_denominator
        for ngram_estimates in estimates[1:]:
            context_counts = lag_values(counts, text_starts, self.training_texts)
            # Cap each n-gram at its prefix and suffix counts, which corrects many false positives.
            counts = np.minimum(ngram_estimates, np.minimum(context_counts, counts))
            prior = self.smoothing * (context_counts + 1) ** 0.75
            probabilities = (counts + prior * probabilities) / (context_counts + prior)
        return probabilities
