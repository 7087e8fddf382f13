"""Tests for the machine learning models, using land model output and synthetic ensembles."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from landtally.learning import comovement, queries
from landtally.learning.emulator import build_emission_examples, predict_held_out
from landtally.learning.families import cluster_runs
from landtally.learning.plausibility import implausible_runs
from landtally.operators.means import HEADLINE_NAMES
from landtally.quality.balances import emission_scale_check
from landtally.sources.tables import read_facts
from landtally.vocabulary import HEADLINE_INDICATORS
from tests.support import NAN, assert_same_rows, create_cleaned_facts_df, make_fact


def make_indicator_facts(run, values, region="World", year=2050):
    """Build the population, GDP, carbon price and emissions facts for one run."""
    labels = {
        "allrun": run,
        "anyregion": region,
        "item_ag": "TOT",
        "scenyear": str(year),
    }
    codes = HEADLINE_INDICATORS.values()
    return [make_fact(*code, value, **labels) for code, value in zip(codes, values)]


def make_ensemble_facts(num_runs=60, unresponsive=None):
    """Build facts for runs whose emissions rise with population and fall with the carbon price.

    The run named by ``unresponsive`` reports a high price but emits as if the price were low.
    """
    rng, rows = Random(5), []
    for run_index in range(num_runs):
        run = f"r{run_index:02d}"
        growth = rng.uniform(0.9, 1.1)
        price = rng.uniform(0, 200)
        price, effective_price = (
            (185.0, 15.0) if run == unresponsive else (price, price)
        )
        for region, base_population in (("A", 10), ("B", 300), ("C", 2000)):
            for year in range(2020, 2101, 10):
                population = base_population * growth
                emissions = population * math.exp(
                    -effective_price / 250 + rng.gauss(0, 0.01)
                )
                gdp = 9 * population * rng.uniform(0.98, 1.02)
                rows += make_indicator_facts(
                    run, [population, gdp, price, emissions], region, year
                )
    return rows


def test_runs_are_assigned_to_nearest_centroid(spark, data_root):
    runs_pdf = queries.cluster_runs(spark, str(data_root / "sf0.01")).toPandas()
    scaled_features = (
        runs_pdf[list(HEADLINE_NAMES)] / runs_pdf[list(HEADLINE_NAMES)].std()
    )
    centroids = scaled_features.groupby(runs_pdf["cluster_id"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1)) == list(runs_pdf["cluster_id"])


@pytest.mark.parametrize(
    "prices", [[], [5.0], [1.0, 1.0, 2.0], [*[0.0] * 200, 1e-3, 2e-3, 1e3]]
)
def test_cluster_count_equals_distinct_run_count_up_to_four(spark, prices):
    rows = [
        x
        for n, price in enumerate(prices)
        for x in make_indicator_facts(f"r{n}", [0.1, 0.1, price, 7.0])
    ]
    incomplete_rows = make_indicator_facts(
        "no emissions", [1.0, 1.0, 1.0, NAN]
    ) + make_indicator_facts(None, [1.0] * 4)
    assignments = cluster_runs(
        create_cleaned_facts_df(spark, rows + incomplete_rows)
    ).collect()
    assert len(assignments) == len(prices)
    assert {row.cluster_id for row in assignments} == set(range(len(set(prices))))
    assert len({(row.carbon_price, row.cluster_id) for row in assignments}) == len(
        set(prices)
    )


@pytest.mark.parametrize("populations", [[0.1] * 3, [0.05, 0.1, 0.15000000000000002]])
def test_floating_point_error_in_mean_does_not_split_cluster(spark, populations):
    rows = [
        row
        for n in range(16)
        for population in (populations if n < 8 else [0.1])
        for row in make_indicator_facts(f"r{n}", [population, 5.0, 10.0 * (n % 4), 7.0])
    ]
    assignments = cluster_runs(create_cleaned_facts_df(spark, rows)).collect()
    assert {row.cluster_id for row in assignments} == {0, 1, 2, 3}
    assert len({(row.carbon_price, row.cluster_id) for row in assignments}) == 4


def test_emulator_outperforms_mean_baseline_on_held_out_runs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    examples_pdf = build_emission_examples(read_facts(spark, data_dir)).toPandas()
    is_held_out = examples_pdf["allrun"].str.endswith(("0", "5"))
    train_means = (
        examples_pdf[~is_held_out]
        .groupby(["anyregion", "year"])["emissions"]
        .mean()
        .rename("mean")
    )

    predictions_pdf = queries.emission_emulator(spark, data_dir).toPandas()
    assert (
        len(predictions_pdf) == is_held_out.sum()
        and np.isfinite(predictions_pdf["predicted"]).all()
    )
    predictions_pdf = predictions_pdf.join(
        train_means, ["anyregion", "year"], how="inner"
    )
    median_errors = (
        predictions_pdf[["predicted", "mean"]]
        .sub(predictions_pdf["actual"], axis=0)
        .abs()
        .median()
    )
    assert median_errors["predicted"] < median_errors["mean"] / 2


def test_emulator_is_robust_to_outliers_and_has_no_target_leakage(spark):
    def predict(held_out_factor):
        rows = make_ensemble_facts(30) + make_indicator_facts(
            "r00", [5.0, 0.0, -1e300, 1.0], region="new", year=1900
        )
        for index, row in enumerate(rows):
            if row["allrun"] == "r00":
                row["value"] *= held_out_factor if row["var_id"] == "EMIS" else 1
            elif index % 101 == 0:
                row["value"] *= 1000
        return predict_held_out(
            create_cleaned_facts_df(spark, rows), col("allrun") == "r00"
        )

    baseline_df = predict(1)
    for row in baseline_df.collect():
        assert math.isfinite(row.predicted)
        assert row.anyregion == "new" or row.predicted == pytest.approx(
            row.actual, rel=0.05
        )
    assert_same_rows(predict(-50).drop("actual"), baseline_df.drop("actual"))


def test_emulator_requires_only_one_training_example(spark):
    facts_df = create_cleaned_facts_df(
        spark,
        make_indicator_facts("a", [1.0, 2.0, 0.0, -4.0])
        + make_indicator_facts("b", [3.0] * 4),
    )
    assert_same_rows(
        predict_held_out(facts_df, lit(True)).select("predicted"), [(None,)] * 2
    )
    predictions_df = predict_held_out(facts_df, col("allrun") == "b")
    assert_same_rows(predictions_df.select("predicted"), [(-4.0,)])


def test_multivariate_outlier_run_ranks_first(spark):
    unscorable_facts = [
        make_fact(allrun="loner"),
        make_fact(allrun="void", value=None),
        make_fact(allrun=None),
    ]
    ranked = implausible_runs(
        create_cleaned_facts_df(
            spark, make_ensemble_facts(unresponsive="r17") + unscorable_facts
        )
    ).collect()
    assert [row.place for row in ranked] == list(range(1, 63))
    assert ranked[0].allrun == "r17" and ranked[0].var_id in ("CTAX", "EMIS")
    assert ranked[0].observed > ranked[0].expected
    assert ranked[0].score > 3 * ranked[1].score
    assert [(row.allrun, row.score) for row in ranked[-2:]] == [
        ("loner", None),
        ("void", None),
    ]
    assert {row.allrun: row.uncompared for row in ranked if row.uncompared} == {
        "loner": 1
    }


@pytest.mark.parametrize("others", ["unrelated", "follow growth", "follow either side"])
def test_detects_inconsistent_pair_among_hundreds_of_indicators(
    spark, others, monkeypatch
):
    monkeypatch.setattr(comovement, "_TILE_INDICATORS", 100)
    rng, rows = Random(8), []
    for run_index in range(60):
        growth, price = rng.uniform(0.9, 1.1), rng.uniform(0, 200)
        price, effective_price = (185.0, 15.0) if run_index == 17 else (price, price)
        pair = [price, math.exp(-effective_price / 250 + rng.gauss(0, 0.01))]
        values = {
            "unrelated": [rng.gauss(1, 0.05) for _ in range(320)],
            "follow growth": [growth * rng.gauss(1, 0.005) for _ in range(320)],
            "follow either side": [
                pair[n % 2] * rng.gauss(1, 0.01) for n in range(320)
            ],
        }[others]
        rows += [
            make_fact(f"v{n}", "u", x, allrun=f"r{run_index}")
            for n, x in enumerate(values + pair)
        ]
    first, second = implausible_runs(create_cleaned_facts_df(spark, rows)).take(2)
    assert (first.allrun, first.indicators) == (
        "r17",
        322,
    ) and first.score > 1.3 * second.score


def test_runs_with_gas_masses_in_wrong_unit_rank_first(spark, data_root):
    facts_df = read_facts(spark, str(data_root / "sf0.01"))
    kilotonne_rows = emission_scale_check(facts_df).where("mass_unit = 'kt'").collect()
    wrong_unit_runs = {row.allrun for row in kilotonne_rows}
    top_rows = implausible_runs(facts_df).take(len(wrong_unit_runs))
    assert wrong_unit_runs and {row.allrun for row in top_rows} == wrong_unit_runs
    assert {row.var_id for row in top_rows} <= {"CH4", "N2O"}


@pytest.mark.parametrize("runs", [4, 20])
def test_detects_scale_error_in_small_ensemble(spark, runs):
    rows = make_ensemble_facts(runs)
    for row in rows:
        row["value"] *= 1000 if (row["allrun"], row["var_id"]) == ("r03", "POPT") else 1
    top_row = implausible_runs(create_cleaned_facts_df(spark, rows)).first()
    assert (top_row.allrun, top_row.var_id, top_row.indicators) == ("r03", "POPT", 4)


@pytest.mark.parametrize(
    "name", ["cluster_runs", "emission_emulator", "implausible_runs"]
)
def test_model_outputs_are_finite_on_adversarial_data(spark, hostile_dir, name):
    rows = getattr(queries, name)(spark, hostile_dir).collect()
    assert rows
    assert all(math.isfinite(x) for row in rows for x in row if isinstance(x, float))
