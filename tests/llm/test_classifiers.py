"""Tests for the toxicity and quality classifiers, using synthetic texts."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from landtally.llm.quality_classifier import (
    FactorisationMachine,
    score_quality,
    train_quality_model,
)
from landtally.llm.sparse import SparseRows
from landtally.llm.toxicity import score_toxicity, train_toxicity_model
from landtally.llm.training import SampleLimit, binary_label, sample_labelled_documents
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    make_doc,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table

EDGE_CASE_LABELS = [
    (900, None, None),
    (None, 1, 1),
    (905, 1, 0),
    (905, 1, 0),
    (903, 7, -1),
    (999, 0, 1),
]


def generate_toxic_text(seed):
    words = generate_text(seed).split()
    for index in Random(seed).sample(range(len(words)), 3):
        words[index] = Random(index).choice(["Grobnak", "grobnaks", "zwyxhead!"])
    return " ".join(words)


def assert_scores_edge_case_rows(scored_df, column):
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row[column] <= 1 for row in rows
    )
    texts = {row.text or "" for row in rows}
    assert len({(row.text or "", row[column]) for row in rows}) == len(texts)
    assert {row.score for row in rows} == {"clash"}


def test_detects_toxic_texts_in_unseen_data(spark):
    rows = [
        make_doc(n, generate_text(n) if n % 5 else generate_toxic_text(n))
        for n in range(400)
    ]
    labels_df = table(
        spark,
        [(n, 1, int(n % 5 == 0)) for n in range(300)] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    model = train_toxicity_model(
        with_conflicting_columns(create_documents_df(spark, rows + EDGE_CASE_ROWS)),
        labels_df,
    )
    toxic_df = score_toxicity(create_documents_df(spark, rows[300:]), model).where(
        "toxicity >= 0.5"
    )
    assert_same_rows(toxic_df.select("doc_id"), [(n,) for n in range(300, 400, 5)])
    edge_case_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    assert_scores_edge_case_rows(score_toxicity(edge_case_df, model), "toxicity")


def test_only_label_dependent_ngrams_get_log_count_ratios(spark):
    df = create_documents_df(
        spark, [make_doc(n, "same zwyx" if n < 10 else "same") for n in range(40)]
    )
    labels_df = table(spark, [(n, 1, int(n < 10)) for n in range(40)], LABEL_SCHEMA)
    # For each of the three sizes, five n-grams extend into " zwyx ": (10.5 / 10) / (1.5 / 30) = 21.
    assert train_toxicity_model(df, labels_df).ratios == pytest.approx(
        [np.log(21)] * 15
    )
    assert len(train_toxicity_model(df, labels_df, max_features=4).buckets) == 4


def test_class_imbalance_does_not_lower_toxicity_scores(spark):
    df = create_documents_df(
        spark, [make_doc(n, "nothing tells these apart") for n in range(100)]
    )
    labels_df = table(spark, [(n, 1, int(n < 5)) for n in range(100)], LABEL_SCHEMA)
    scored_df = score_toxicity(df, train_toxicity_model(df, labels_df))
    assert scored_df.first().toxicity == pytest.approx(0.5, abs=0.02)


def test_detects_low_quality_texts_in_unseen_data(spark):
    def make_text(doc_id):
        clean_text = generate_text(doc_id, 40 + doc_id % 90)
        low_quality_texts = [
            clean_text.upper(),
            clean_text.replace(" ", "### "),
            "buy now " * 40,
        ]
        return low_quality_texts[doc_id % 3] if doc_id % 4 == 0 else clean_text

    rows = [make_doc(n, make_text(n)) for n in range(400)]
    labels_df = table(
        spark,
        [(n, int(n % 4 > 0), 0) for n in range(300)] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    model = train_quality_model(
        with_conflicting_columns(create_documents_df(spark, rows + EDGE_CASE_ROWS)),
        labels_df,
    )
    low_quality_df = score_quality(create_documents_df(spark, rows[300:]), model).where(
        "quality < 0.5"
    )
    assert_same_rows(
        low_quality_df.select("doc_id"), [(n,) for n in range(300, 400, 4)]
    )
    edge_case_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    assert_scores_edge_case_rows(score_quality(edge_case_df, model), "quality")


def test_factorisation_machine_learns_nonlinear_feature_interaction(spark):
    words = ["alpha", "gamma"]
    sources = ["forum", None]
    df = create_documents_df(
        spark, [make_doc(n, words[n % 2], sources[n // 2 % 2]) for n in range(20_000)]
    )
    labels_df = table(
        spark, [(n, int(n % 2 == n // 2 % 2), 0) for n in range(20_000)], LABEL_SCHEMA
    )
    model = train_quality_model(df, labels_df, metadata=["source", "n_chars"])
    accepted_df = score_quality(df.where("doc_id < 4"), model).where("quality >= 0.5")
    assert_same_rows(accepted_df.select("doc_id"), [(0,), (3,)])


def test_margins_and_gradient_match_naive_pairwise_sum():
    rng = np.random.default_rng(3)
    dense = rng.normal(size=(6, 5)) * (rng.random((6, 5)) < 0.7)
    parameters = rng.normal(size=1 + 4 * 5)
    targets = np.arange(6) % 2

    def pairwise_margins(vector):
        model = FactorisationMachine.from_vector(vector, 5)
        pair_weights = model.factors.T @ model.factors
        interactions = (
            pair_weights[i, j] * dense[:, i] * dense[:, j]
            for i, j in combinations(range(5), 2)
        )
        return model.bias + dense @ model.weights + sum(interactions)

    def loss(vector):
        return np.logaddexp(0, (1 - 2 * targets) * pairwise_margins(vector)).mean()

    model = FactorisationMachine.from_vector(parameters, 5)
    features = SparseRows.from_dense(dense)
    assert model.margins(features) == pytest.approx(pairwise_margins(parameters))
    numerical_gradient = [
        (loss(parameters + h) - loss(parameters - h)) / 2e-6 for h in 1e-6 * np.eye(21)
    ]
    assert model.gradient(features, targets) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize(
    "train, score, column",
    [
        (train_toxicity_model, score_toxicity, "toxicity"),
        (train_quality_model, score_quality, "quality"),
    ],
)
def test_handles_empty_input_and_single_class_labels(spark, train, score, column):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [make_doc(1, "some words")])
    labels_df = table(spark, [(1, 0, 0)], LABEL_SCHEMA)
    untrained_model = train(empty_df, labels_df)
    assert score(empty_df, untrained_model).collect() == []
    assert score(single_doc_df, untrained_model).first()[column] == 0.5
    assert score(single_doc_df, train(single_doc_df, labels_df)).first()[column] < 0.5


def test_sample_respects_limits_regardless_of_partitioning(spark):
    df = create_documents_df(
        spark, [make_doc(n % 500, "ten bytes!") for n in range(1000)]
    )
    labels_df = spark.range(2000).select(
        col("id").alias("doc_id"), lit(True).alias("good")
    )

    def sample_doc_ids(source_df, limit):
        sampled_df = sample_labelled_documents(
            source_df, labels_df, binary_label("good"), limit
        )
        return sorted(row.doc_id for row in sampled_df.collect())

    row_limited_ids = sample_doc_ids(df, SampleLimit(rows=30))
    assert len(set(row_limited_ids)) == len(row_limited_ids) == 30
    assert (
        sample_doc_ids(df.repartition(5), SampleLimit(text_bytes=305))
        == row_limited_ids
    )
