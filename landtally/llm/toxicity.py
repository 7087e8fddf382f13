"""A toxicity classifier: logistic regression on character n-grams, scaled by naive Bayes ratios.

Each feature is an n-gram's term frequency times the log ratio of its document frequency in toxic
and clean texts (Wang and Manning, 2012). With a uniform L2 penalty, this lets the model rely on
discriminative n-grams and largely ignore the rest. The term frequency saturates, more slowly for
longer texts, so that incidental matches in a long clean text do not add up to a false positive.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, when

from landtally.llm import training
from landtally.llm.arrays import unpack
from landtally.llm.documents import normalised_text
from landtally.llm.training import SampleLimit
from landtally.llm.workers import make_batch_udf, split_batches
from landtally.tasks import distribute_package

NGRAM_SIZES = range(4, 7)

# Term frequency reaches half saturation at one occurrence, plus one per this many characters.
_SATURATION_CHARACTERS = 500
_CHUNK_CHARACTERS = 1 << 17
_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Critical value at p = 0.001 for the G-test of independence between an n-gram and the label.
_MIN_EVIDENCE = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """The hash buckets selected as features, with a log-count ratio and a weight for each."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def packed_features(self, texts: pa.Array) -> pa.Array:
        """Return each text's feature vector as packed float16 bytes."""
        rows = [
            self._features(text).astype(np.float16).tobytes()
            for text in texts.to_pylist()
        ]
        return pa.array(rows, pa.binary())

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        logits = [
            (self._features(text) * self.weights).sum() for text in texts.to_pylist()
        ]
        return pa.array(training.sigmoid(np.array(logits) + self.bias))

    def _features(self, text: str) -> np.ndarray:
        index_chunks = (
            self._feature_of_bucket[buckets] for buckets in _ngram_buckets(text)
        )
        counts = sum(
            np.bincount(chunk, minlength=len(self.buckets) + 1)
            for chunk in index_chunks
        )[:-1]
        return self.ratios * counts / (counts + 1 + len(text) / _SATURATION_CHARACTERS)

    @cached_property
    def _feature_of_bucket(self) -> np.ndarray:
        sentinel = len(self.buckets)
        feature_indices = np.full(
            1 << _BUCKET_BITS, sentinel, np.min_scalar_type(sentinel)
        )
        feature_indices[self.buckets] = np.arange(sentinel)
        return feature_indices


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    limit: SampleLimit = SampleLimit(),
    max_features: int = 2048,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Train on a sample, bounded by ``limit``, of the documents labelled 0 or 1 in ``labels``.

    The features are the hashed n-grams significantly associated with the label, limited to the top
    ``max_features``. ``penalty`` is the L2 regularisation strength (the precision of the weights'
    Gaussian prior). The loss uses balanced class weights, so that class imbalance does not push
    toxic texts below a score of 0.5. With no labelled documents, the model scores every text 0.5.
    """
    sample_df = training.sample_labelled_documents(
        documents, labels, training.binary_label(label), limit
    )
    buckets, ratios = _select_features(sample_df, max_features)
    model = ToxicityModel(buckets, ratios, np.zeros(len(buckets)))

    features_udf = make_batch_udf(
        documents.sparkSession, model.packed_features, "binary"
    )
    examples, targets = training.collect_examples(sample_df, features_udf("text"))
    sample_weights = len(targets) / (2 * np.bincount(targets)[targets])

    def compute_gradient(parameters: np.ndarray, batch: np.ndarray) -> np.ndarray:
        weights, bias = parameters[:-1], parameters[-1]
        flat_features = unpack(examples.take(batch), np.float16)[0]
        features = flat_features.reshape(len(batch), len(buckets)).astype(np.float64)
        errors = training.sigmoid(features @ weights + bias) - targets[batch]
        errors *= sample_weights[batch] / len(batch)
        return np.append(
            errors @ features + penalty / len(targets) * weights, errors.sum()
        )

    learning_rates = np.append(np.full(len(buckets), 0.04), 0.1)
    fitted = training.minimise_with_adam(
        np.zeros(len(buckets) + 1), compute_gradient, len(targets), 5, learning_rates
    )
    return replace(model, weights=fitted[:-1], bias=float(fitted[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``toxicity`` column with the probability that the full text is toxic.

    The score depends only on the text, so identical texts get the same score regardless of id. Null
    and empty texts have no n-grams and are scored by the bias alone.
    """
    score_udf = make_batch_udf(documents.sparkSession, model.probabilities, "double")
    return documents.withColumn("toxicity", score_udf(normalised_text()))


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield each n-gram's hash bucket, in chunks, after lowercasing and collapsing whitespace."""
    overlap = ""
    for chunk in _split_into_chunks(f" {text} "):
        # The "|" sentinels preserve a leading or trailing space through split().
        normalised = " ".join(f"|{overlap}{chunk.lower()}|".split())[1:-1]
        code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
        hashes = code_points * _HASH_MULTIPLIER
        buckets = []
        for size in range(2, NGRAM_SIZES.stop):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                n_overlap_ngrams = max(len(overlap) - size + 1, 0)
                buckets.append(hashes[n_overlap_ngrams:] >> (32 - _BUCKET_BITS))
        yield np.concatenate(buckets, dtype=np.intp)
        overlap = normalised[1 - max(NGRAM_SIZES) :]


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split a text into consecutive chunks, breaking at a space where possible."""
    start = 0
    while start < len(text):
        min_stop = start + _CHUNK_CHARACTERS
        max_stop = start + 2 * _CHUNK_CHARACTERS
        stop = text.find(" ", min_stop, max_stop) + 1 or max_stop
        yield text[start:stop]
        start = stop


def _bucket_indexer(text: str) -> np.ndarray:
    """Return a text's buckets as an index array, or as a boolean mask if the text is long."""
    if len(text) <= _CHUNK_CHARACTERS:
        return np.concatenate([*_ngram_buckets(text)])
    is_present = np.zeros(1 << _BUCKET_BITS, bool)
    for buckets in _ngram_buckets(text):
        is_present[buckets] = True
    return is_present


def _count_texts_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in split_batches(batches):
        for row in batch.to_pylist():
            # NumPy increments a repeated index only once, so this counts texts, not occurrences.
            counts[row["label"]][_bucket_indexer(row["text"])] += 1
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen_buckets, *counts[:, seen_buckets]], ["bucket", "clean", "toxic"]
    )


def _select_features(
    sample_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top significant buckets by G statistic, and their log-count ratios."""
    distribute_package(sample_df.sparkSession)
    label_counts = dict(sample_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return np.empty(0, np.int64), np.empty(0)
    n_clean = label_counts[0]
    n_toxic = label_counts[1]
    toxic_rate = n_toxic / (n_clean + n_toxic)

    clean_count = F.sum("clean")
    toxic_count = F.sum("toxic")
    g_present = _g_statistic(clean_count, toxic_count, toxic_rate)
    g_absent = _g_statistic(n_clean - clean_count, n_toxic - toxic_count, toxic_rate)
    # Split the smoothing pseudo-count by class prior, so that no evidence gives a log ratio of zero.
    log_ratio = log((toxic_count + 2 * toxic_rate) / n_toxic) - log(
        (clean_count + 2 * (1 - toxic_rate)) / n_clean
    )
    top_features = (
        sample_df.select("label", "text")
        .mapInArrow(_count_texts_by_bucket, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg((g_present + g_absent).alias("evidence"), log_ratio.alias("ratio"))
        .where(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "bucket")
        .limit(max_features)
        .toArrow()
    )
    return top_features["bucket"].to_numpy(), top_features["ratio"].to_numpy()


def _g_statistic(clean_count: Column, toxic_count: Column, toxic_rate: float) -> Column:
    """Compute the G statistic of the observed class counts against the expected ``toxic_rate``."""

    def g_term(observed: Column, class_prior: float) -> Column:
        expected = (clean_count + toxic_count) * class_prior
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    return 2 * (g_term(clean_count, 1 - toxic_rate) + g_term(toxic_count, toxic_rate))
