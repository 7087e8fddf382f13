"""Shared classifier training utilities: bounded sampling of labelled documents and an optimiser."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, when

from landtally.llm.documents import document_id, deterministic_uniform, normalised_text
from landtally.llm.tables import materialize

_BATCH_ROWS = 128
_MIN_STEPS = 200


@dataclass(frozen=True)
class SampleLimit:
    """Upper bounds on the document count and total text size of a training sample."""

    rows: int = 20_000
    text_bytes: int = 128 << 20


@dataclass(frozen=True)
class Examples:
    """Features in collection order. Sorting or concatenating them would double their memory use."""

    features: pa.ChunkedArray
    order: np.ndarray

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the features of the examples at ``indices``, which must not be empty."""
        rows = (
            self.features.slice(position, 1)
            for position in self.order[indices].tolist()
        )
        return pa.concat_arrays([chunk for row in rows for chunk in row.chunks])


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: Column,
    limit: SampleLimit,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return a materialized, deterministic random sample of the labelled documents.

    The columns are ``doc_id``, ``label``, the full ``text`` and ``extra``. ``label`` is read from
    ``labels``, which is joined on ``doc_id``. Rows with a null id or label are dropped. Ids are
    deduplicated by taking the maximum label and the maximum text.
    """
    candidates_df = (
        labels.select(document_id(), label.alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select(document_id()).distinct(), "doc_id", "left_semi")
        .withColumn("draw", deterministic_uniform(col("doc_id")))
    )
    candidates_df = materialize(candidates_df, "labels")
    # Downsample first, with a wide margin, to keep the sort small regardless of the label count.
    fraction = (2 * limit.rows + 100) / max(candidates_df.count(), 1)
    selected_df = (
        candidates_df.where(col("draw") < fraction)
        .orderBy("draw", "doc_id")
        .limit(limit.rows)
    )
    sample_df = (
        documents.select(
            document_id(), struct(normalised_text(), *extra).alias("content")
        )
        .join(broadcast(selected_df), "doc_id")
        .groupBy("doc_id", "label", "draw")
        .agg(F.max("content").alias("content"))
    )
    sample_df = materialize(
        sample_df.select("doc_id", "label", "draw", "content.*"), "labelled-sample"
    )

    total_bytes = 0
    for draw, text_bytes in sorted(
        sample_df.select("draw", octet_length("text")).collect()
    ):
        total_bytes += text_bytes
        if total_bytes > limit.text_bytes:
            return sample_df.where(col("draw") < draw).drop("draw")
    return sample_df.drop("draw")


def binary_label(column_name: str) -> Column:
    """Cast a label column to 0 or 1. Any other value becomes null."""
    return when(
        col(column_name).try_cast("double").isin(0, 1), col(column_name).try_cast("int")
    )


def collect_examples(
    sample_df: DataFrame, features: Column
) -> tuple[Examples, np.ndarray]:
    """Collect the features and labels of a :func:`sample_labelled_documents` result in id order."""
    table = sample_df.select("doc_id", "label", features.alias("features")).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    return Examples(table["features"], order), table["label"].to_numpy()[order]


def minimise_with_adam(
    initial_parameters: np.ndarray,
    gradient_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_examples: int,
    epochs: int,
    learning_rate: float | np.ndarray,
) -> np.ndarray:
    """Optimise ``initial_parameters`` with mini-batch Adam and linear learning rate decay.

    ``gradient_fn`` takes the parameters and the indices of a mini-batch. Batches are sampled with a
    fixed seed, so the same examples always produce the same parameters.
    """
    rng = np.random.default_rng(0)
    parameters = initial_parameters.copy()
    first_moment = np.zeros_like(initial_parameters)
    second_moment = np.zeros_like(initial_parameters)
    n_steps = max(_MIN_STEPS, epochs * n_examples // _BATCH_ROWS) if n_examples else 0
    for step in range(1, n_steps + 1):
        batch = rng.choice(n_examples, min(n_examples, _BATCH_ROWS), replace=False)
        gradient = gradient_fn(parameters, batch)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        lr_scale = (
            (1 - step / (n_steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        parameters -= (
            lr_scale * learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        )
    return parameters


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -logits))
