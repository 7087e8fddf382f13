"""Tests for physical plan properties that affect performance on large or skewed data."""

import re

import pytest
from pyspark.sql.functions import col, lit, sin, when

from landtally.catalog import QUERIES
from landtally.operators import joins
from landtally.operators.ordering import sort_by_scenario
from landtally.operators.rules import apply_rules
from landtally.plans.profiles import PRESETS, load_profile
from landtally.plans.report import build_report, keep_latest_runs
from landtally.publishing.deliveries import apply_deliveries
from landtally.session import session_settings
from landtally.sinks.scenario_csv import write_by_scenario
from landtally.sources.csv_exports import parse_lines
from landtally.sources.settings import read_rulebook
from landtally.sources.tables import read_facts, read_table
from tests.support import (
    assert_same_rows,
    create_deliveries_df,
    make_delivery,
    make_fact,
    get_final_plan,
    report_row,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Scale the AQE partition size and skew thresholds down to the size of the test data.
TINY_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "STORED_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MEASURED_BROADCAST_BYTES", -1)
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | TINY_PARTITIONS):
        yield


def create_skewed_df(spark, base_row, skew_column):
    """Replicate ``base_row``, varying ``value`` and ``skew_column``; a third share one hot key."""
    skewed_key = when(col("id") % 3 == 0, "hot").otherwise(
        (col("id") % 200).cast("string")
    )
    columns = {name: lit(constant) for name, constant in base_row.items()}
    columns |= {skew_column: skewed_key, "value": sin("id")}
    return spark.range(60_000, numPartitions=8).withColumns(columns).drop("id")


def get_max_codegen_method_size(spark, build_df, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        build_df().explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_report_scans_twice_and_shuffles_only_aggregated_rows(spark, data_dir):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_final_plan(QUERIES["standard_report_rows"](spark, data_dir))
    assert plan.count("FileScan parquet [var_id") == 2
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan and "allrun" not in plan


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("gas_emissions", 1, 0),
        ("fertiliser_totals", 1, 1),
        ("market_balance_check", 1, 1),
        ("land_balance_check", 1, 1),
        ("regroup_regions", 1, 1),
        ("fact_fate_ledger", 1, 2),
        ("item_tree_rollup", 1, 2),
        ("cumulative_emissions", 1, 2),
    ],
)
def test_fact_scan_and_shuffle_counts(spark, data_dir, name, scans, shuffles):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_final_plan(QUERIES[name](spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[(allrun|var_id)", plan)) == scans
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_ranking_applies_window_group_limit_before_shuffle(spark, hostile_dir):
    plan = get_final_plan(QUERIES["largest_scenario_effects"](spark, hostile_dir))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


@pytest.mark.parametrize("preset", PRESETS)
def test_report_codegen_stays_under_jit_limit(spark, data_dir, preset, capsys):
    raw_df = read_table(spark, data_dir, "output_ag")
    profile = load_profile(spark, preset, data_dir)
    method_size = get_max_codegen_method_size(
        spark, lambda: build_report(raw_df, profile), capsys
    )
    assert method_size < JIT_LIMIT_BYTES


def test_line_parser_codegen_stays_under_jit_limit(spark, data_dir, capsys):
    lines_df = read_table(spark, data_dir, "export_lines")
    assert (
        get_max_codegen_method_size(spark, lambda: parse_lines(lines_df), capsys)
        < JIT_LIMIT_BYTES
    )


def test_rules_over_broadcast_threshold_use_shuffle_join(spark, data_dir, request):
    facts_df = read_facts(spark, data_dir)
    rulebook = read_rulebook(spark, data_dir)
    expected = apply_rules(facts_df, rulebook).collect()
    request.getfixturevalue("nothing_is_small")
    shuffled_df = apply_rules(facts_df, rulebook)
    assert "Broadcast" not in get_final_plan(shuffled_df)
    assert_same_rows(shuffled_df, expected)


def test_keep_latest_runs_uses_skew_join_without_broadcast(spark, nothing_is_small):
    assert "skew=true" in get_final_plan(
        keep_latest_runs(create_skewed_df(spark, make_fact(), "allscen3"))
    )


def test_apply_deliveries_uses_skew_join_without_broadcast(spark, nothing_is_small):
    deliveries_df = create_deliveries_df(spark, [make_delivery(1, 8, item_ag="1")])
    assert "skew=true" in get_final_plan(
        apply_deliveries(create_skewed_df(spark, make_fact(), "item_ag"), deliveries_df)
    )


def test_sort_spreads_duplicate_rows_from_one_partition_across_tasks(spark):
    df = (
        create_skewed_df(spark, report_row(), "scenario")
        .withColumn("value", lit(1.0))
        .coalesce(1)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = sort_by_scenario(df).rdd.glom().map(len).collect()
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_skewed_scenario_is_written_by_multiple_tasks(spark, tmp_path):
    with session_settings(spark, TINY_PARTITIONS):
        write_by_scenario(
            create_skewed_df(spark, report_row(), "scenario"), f"{tmp_path}/"
        )
    assert len(list(tmp_path.glob("label=hot/*.csv"))) > 1
