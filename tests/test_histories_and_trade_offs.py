"""Tests for running aggregates and dependent queries, against brute-force and hand-computed results."""

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from landtally.analysis.trade_offs import flag_pareto_efficient_runs
from landtally.analysis.transitions import compute_land_transitions
from landtally.operators.running import WINDOW_ROWS, Grouping
from landtally.publishing.history import build_fact_history, get_facts_as_of
from landtally.session import session_settings
from tests.support import (
    NAN,
    assert_same_rows,
    create_cleaned_facts_df,
    create_deliveries_df,
    make_delivery,
    make_fact,
)

START = datetime(2026, 3, 2)
LAND_CLASSES = (
    "1.1.AnnualCrp 1.2.1.PlantationFoodCrp 1.2.2.PlantationEnerCrp 1.3.OthCrpLnd 2.Grassland "
    "3.Forest 4.OthNatLand 5.OthLand"
).split()


@pytest.fixture
def unmerged_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def with_received_at(row, minute):
    return row | {"received_at": START + timedelta(minutes=minute)}


def test_running_sum_splits_skewed_key_across_tasks(spark, unmerged_partitions):
    df = spark.range(3000).withColumn("key", when(col("id") >= 2000, col("id") % 100))
    grouping = Grouping.measured(df, ["key"], limit=50)
    running_sum_df = grouping.with_preceding(df, "earlier", "sum", lit(1), [desc("id")])
    expected = [
        (n, (1999 - n if n < 2000 else (2999 - n) // 100) or None) for n in range(3000)
    ]
    assert_same_rows(running_sum_df.drop("key"), expected)
    partitions_pdf = running_sum_df.withColumn("task", spark_partition_id()).toPandas()
    assert partitions_pdf["task"].value_counts().max() < 1000


def test_fact_history_matches_hand_computed_validity_periods(spark):
    deliveries = [
        with_received_at(make_delivery(1, 8, value=1.0), 10),
        with_received_at(make_delivery(2, 7, value=2.0), 20),
        with_received_at(make_delivery(3, 9, value=3.0), 30),
        *[with_received_at(make_delivery(4, 9, value=None), 30)] * 2,
        with_received_at(make_delivery(5, 10, withdrawn=True), 40),
        with_received_at(make_delivery(6, 11, value=6.0), 50),
    ]
    history_df = build_fact_history(create_deliveries_df(spark, deliveries))
    periods_df = history_df.select(
        "delivery_id", *map(F.minute, ["valid_from", "valid_to"]), "ended_by"
    )
    expected = [
        (1, 10, 30, "correction"),
        (4, 30, 40, "withdrawal"),
        (6, 50, None, None),
    ]
    assert_same_rows(periods_df, expected)
    for minute, expected_ids in [(9, []), (29, [1]), (30, [4]), (40, []), (999, [6])]:
        snapshot_df = get_facts_as_of(history_df, START + timedelta(minutes=minute))
        assert [row.delivery_id for row in snapshot_df.collect()] == expected_ids


@pytest.mark.parametrize("window_rows", [20, WINDOW_ROWS])
def test_history_of_frequently_corrected_fact_matches_brute_force(
    spark, unmerged_partitions, window_rows
):
    rng, deliveries, expected = Random(1), [], []
    for delivery_id in range(400):
        minute, run = rng.randrange(200), rng.choice(
            [None, None, f"r{delivery_id % 30}"]
        )
        hour = rng.choice([None, minute // 10, minute // 10 + 1, minute // 20])
        deliveries.append(
            with_received_at(
                make_delivery(delivery_id, hour, rng.random() < 0.2, allrun=run), minute
            )
        )

    def get_version_as_of(versions, timestamp):
        received = (row for row in versions if row["received_at"] <= timestamp)
        return max(
            received,
            key=lambda row: (row["computed_at"] or datetime.min, row["delivery_id"]),
        )

    for run in {row["allrun"] for row in deliveries}:
        versions = sorted(
            (x for x in deliveries if x["allrun"] == run),
            key=lambda x: x["received_at"],
        )
        effective_versions = [
            row
            for row in versions
            if get_version_as_of(versions, row["received_at"]) is row
        ]
        for row, next_row in pairwise([*effective_versions, {}]):
            ended_by = {True: "withdrawal", False: "correction"}.get(
                next_row.get("withdrawn")
            )
            if not row["withdrawn"]:
                expected.append(
                    (row["delivery_id"], next_row.get("received_at"), ended_by)
                )
    history_df = build_fact_history(
        create_deliveries_df(spark, deliveries + deliveries[::3]), window_rows
    )
    assert_same_rows(history_df.select("delivery_id", "valid_to", "ended_by"), expected)


@pytest.mark.parametrize("window_rows", [40, WINDOW_ROWS])
def test_pareto_efficient_runs_match_pairwise_comparison(
    spark, unmerged_partitions, window_rows
):
    rng, facts, expected = Random(2), [], []
    for region, num_runs in [("crowded", 300), ("few", 5), ("alone", 1)]:
        objectives = {}
        for run in map("r{}".format, range(num_runs)):
            price = rng.randrange(-2, 8)
            forest_loss = rng.randrange(-8, 2)
            objectives[run] = (
                rng.randrange(4) - price - forest_loss,
                price,
                forest_loss,
            )
            labels = {"allrun": run, "anyregion": region, "item_ag": "TOT"}
            for offset in (0, 1, NAN):
                facts += [
                    make_fact(
                        "EMIS", "Mt CO2eq/yr", objectives[run][0] - offset, **labels
                    ),
                    make_fact("CTAX", "USD/tCO2e", price - offset, **labels),
                    make_fact(
                        "LAND2",
                        "1000 ha",
                        offset - forest_loss,
                        **labels | {"item_ag": "3.Forest"},
                    ),
                ]
        dominated_by = {
            run: [
                x
                for x in objectives
                if objectives[x] != point and all(map(int.__le__, objectives[x], point))
            ]
            for run, point in objectives.items()
        }
        for run, dominators in dominated_by.items():
            best = min(
                ((objectives[x][0], x) for x in dominators if not dominated_by[x]),
                default=(0, None),
            )
            expected.append((region, run, objectives[run][0], not dominators, best[1]))
    result_df = flag_pareto_efficient_runs(
        create_cleaned_facts_df(spark, facts), window_rows
    )
    assert_same_rows(
        result_df.drop("allscen1", "year", "carbon_price", "forest_area"), expected
    )


def test_land_transitions_match_hand_computed_values(spark):
    areas_by_year = {
        "2010": [100, 50, 50, 50, 100, 100, 100, 1e9],
        "2015": [0, 0, 0, 0, 0, 0, 0, NAN],
        "2020": [130, 50, 50, 50, 110, 80, 90, 1e9 + 500],
        "2030": [130, 50, 50, 50, 110, 70, 90, 1e9],
    }
    facts = [
        make_fact(
            "LAND2", "1000 ha", area + offset, item_ag=item, scenyear=year, allrun=None
        )
        for year, areas in areas_by_year.items()
        for item, area in zip(LAND_CLASSES, areas)
        for offset in (-1, 1)
    ]
    transitions_df = compute_land_transitions(create_cleaned_facts_df(spark, facts))
    # Losses are 20 and 10 and gains are 30 and 10, so each transition is loss * gain / 40.
    assert_same_rows(
        transitions_df.select(transitions_df.columns[-5:]),
        [
            (2010, 2020, "3.Forest", "1.1.AnnualCrp", 15.0),
            (2010, 2020, "3.Forest", "2.Grassland", 5.0),
            (2010, 2020, "4.OthNatLand", "1.1.AnnualCrp", 7.5),
            (2010, 2020, "4.OthNatLand", "2.Grassland", 2.5),
        ],
    )
