"""A quality classifier: a factorisation machine (Rendle, 2010) over sparse document features.

Each feature has a weight and a short vector of latent factors, and each pairwise interaction is the
dot product of two such vectors. Per factor, the sum over all pairs is half the difference between
the squared sum and the sum of squares, so scoring is linear in a document's number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landtally.llm import training
from landtally.llm.documents import normalised_text
from landtally.llm.quality_features import (
    NUM_STATISTICS,
    NUM_FEATURES,
    extract_document_features,
    build_metadata_tags,
)
from landtally.llm.sparse import ROW_TYPE, SparseRows
from landtally.llm.training import SampleLimit
from landtally.llm.workers import make_batch_udf


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a bias, a weight per feature and a (rank, features) ``factors`` matrix."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def from_vector(
        cls, parameters: np.ndarray, n_features: int
    ) -> "FactorisationMachine":
        """Build a model from a flat vector of the bias, weights and factors, in that order."""
        matrix = parameters[1:].reshape(-1, n_features)
        return cls(float(parameters[0]), matrix[0], matrix[1:])

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return the log-odds of each row."""
        return self._margins(features, self._factor_sums(features))

    def gradient(self, features: SparseRows, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss, in the layout :meth:`from_vector` expects."""
        factor_sums = self._factor_sums(features)
        errors = (
            training.sigmoid(self._margins(features, factor_sums)) - targets
        ) / len(targets)
        pairwise_grad = np.array(
            [features.transposed_times(errors * row) for row in factor_sums]
        )
        factor_grad = (
            pairwise_grad - self.factors * features.squared().transposed_times(errors)
        )
        return np.concatenate(
            [[errors.sum()], features.transposed_times(errors), *factor_grad]
        )

    def _factor_sums(self, features: SparseRows) -> np.ndarray:
        return np.array([features.times(factor) for factor in self.factors])

    def _margins(self, features: SparseRows, factor_sums: np.ndarray) -> np.ndarray:
        sum_of_squares = features.squared().times((self.factors**2).sum(axis=0))
        return (
            self.bias
            + features.times(self.weights)
            + (sum(factor_sums**2) - sum_of_squares) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it requires alongside the text."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def probabilities(self, texts: pa.Array, tags: pa.Array) -> pa.Array:
        """Return the probability that each document is of good quality."""
        return pa.array(
            training.sigmoid(
                self.machine.margins(extract_document_features(texts, tags))
            )
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    limit: SampleLimit = SampleLimit(),
    rank: int = 8,
    penalty: float = 10.0,
) -> QualityModel:
    """Fit the model on a sample, capped by ``limit``, of the documents labelled 0 or 1 in ``labels``.

    ``metadata`` lists the columns of ``documents`` to use as features alongside the text; null is a
    separate category. ``rank`` is the number of latent factors, and ``penalty`` the precision of
    the Gaussian prior on word and metadata features. With no labelled documents, every score is 0.5.
    """
    tags = build_metadata_tags(documents, metadata)
    sample = training.sample_labelled_documents(
        documents, labels, training.binary_label(label), limit, extra=[tags]
    )
    features_udf = make_batch_udf(
        documents.sparkSession, _extract_feature_lists, ROW_TYPE
    )
    examples, targets = training.collect_examples(sample, features_udf("text", "tags"))
    return QualityModel(
        _fit_factorisation_machine(examples, targets, rank, penalty), tuple(metadata)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add the probability of good quality as ``quality``, replacing any column of that name.

    The score depends only on the full text and the model's metadata columns, not on the document
    id. Null and empty texts are scored as texts with no words.
    """
    score_udf = make_batch_udf(documents.sparkSession, model.probabilities, "double")
    tags = build_metadata_tags(documents, model.metadata)
    return documents.withColumn("quality", score_udf(normalised_text(), tags))


def _extract_feature_lists(texts: pa.Array, tags: pa.Array) -> pa.Array:
    return extract_document_features(texts, tags).to_arrow()


def _fit_factorisation_machine(
    examples: pa.Array, targets: np.ndarray, rank: int, penalty: float
) -> FactorisationMachine:
    if not len(targets):
        return FactorisationMachine(
            0.0, np.zeros(NUM_FEATURES), np.zeros((rank, NUM_FEATURES))
        )
    # Every example updates the bias and the statistics, so they get a higher learning rate and less
    # weight decay than the word features, which are sparse enough to overfit a noisy label.
    is_dense = np.append(
        True, np.tile(np.arange(NUM_FEATURES) < NUM_STATISTICS, rank + 1)
    )
    weight_decay = np.where(is_dense, 0.01, 1.0) * penalty / len(targets)

    def compute_gradient(
        parameters: np.ndarray, batch_indices: np.ndarray
    ) -> np.ndarray:
        model = FactorisationMachine.from_vector(parameters, NUM_FEATURES)
        features = SparseRows.from_arrow(examples.take(batch_indices), NUM_FEATURES)
        return (
            model.gradient(features, targets[batch_indices]) + weight_decay * parameters
        )

    initial_params = np.append(
        np.zeros(1 + NUM_FEATURES),
        np.random.default_rng(0).normal(0, 0.01, rank * NUM_FEATURES),
    )
    fitted_params = training.minimise_with_adam(
        initial_params,
        compute_gradient,
        len(targets),
        4,
        np.where(is_dense, 0.1, 0.002),
    )
    return FactorisationMachine.from_vector(fitted_params, NUM_FEATURES)
