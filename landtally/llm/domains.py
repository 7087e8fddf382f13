"""A softmax classifier over hashed bag-of-words features that predicts domain probabilities."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from landtally.llm import arrays, training
from landtally.llm.documents import has_words
from landtally.llm.sparse import ROW_TYPE, SparseRows
from landtally.llm.training import SampleLimit
from landtally.llm.workers import make_batch_udf

_WORD_BUCKETS = 1 << 15
_NUM_FEATURES = 1 + _WORD_BUCKETS


@dataclass(frozen=True)
class DomainClassifier:
    """A model with one weight row per domain. ``None`` is the catch-all domain for unlisted labels."""

    domains: tuple[str | None, ...]
    weights: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and a row of posterior probabilities for each text."""
        word_counts, features = _features(texts)
        return word_counts, _compute_posteriors(features, self.weights)


def train_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    domains: Sequence[str],
    limit: SampleLimit = SampleLimit(),
    penalty: float = 0.1,
) -> DomainClassifier:
    """Train the classifier on a sample of the labelled documents, capped by ``limit``.

    Labels not in ``domains`` are grouped into a catch-all domain. Null labels are excluded, as are
    texts without words, which cannot contribute to a domain's quota. The classifier only predicts
    domains present in the sample; if the sample is empty, it assigns every text to the catch-all
    domain. ``penalty`` is the L2 regularisation strength (the precision of the weights' prior).
    """
    domain_array = array(*map(lit, domains)).cast("array<string>")
    domain_id = array_position(domain_array, col(label).cast("string"))
    sample = training.sample_labelled_documents(
        documents, labels, domain_id, limit
    ).where(has_words())
    features_udf = make_batch_udf(
        documents.sparkSession, _extract_feature_lists, ROW_TYPE
    )
    examples, domain_ids = training.collect_examples(sample, features_udf("text"))
    observed_ids, targets = np.unique(domain_ids, return_inverse=True)
    classes = tuple([None, *domains][position] for position in observed_ids) or (None,)

    def compute_gradient(weights: np.ndarray, batch: np.ndarray) -> np.ndarray:
        features = SparseRows.from_arrow(examples.take(batch), _NUM_FEATURES)
        errors = (
            _compute_posteriors(features, weights)
            - np.eye(len(classes))[targets[batch]]
        ) / len(batch)
        loss_gradient = np.array(
            [features.transposed_times(column) for column in errors.T]
        )
        return loss_gradient + penalty / len(targets) * weights

    initial_weights = np.zeros((len(classes), _NUM_FEATURES))
    return DomainClassifier(
        classes,
        training.minimise_with_adam(
            initial_weights, compute_gradient, len(targets), 2, 0.1
        ),
    )


def _features(texts: pa.Array) -> tuple[np.ndarray, SparseRows]:
    word_counts = np.zeros(len(texts), np.int64)

    def iter_hashed_chunks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words in arrays.iter_word_chunks(pc.ascii_lower(texts)):
            word_counts[:] += words.counts
            yield arrays.hash_strings(words.values), words.owners

    bag_of_words = SparseRows.from_hashes(
        iter_hashed_chunks(), len(texts), _WORD_BUCKETS
    )
    bias = SparseRows.from_dense(np.ones((len(texts), 1)))
    return word_counts, SparseRows.side_by_side(bias, bag_of_words)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return _features(texts)[1].to_arrow()


def _compute_posteriors(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    logits = np.column_stack([features.times(row) for row in weights])
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
