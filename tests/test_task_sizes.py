"""Tests that larger inputs increase the task count, not the task size, without changing results."""

import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from landtally.analysis.comparisons import ensemble_spread
from landtally.analysis.groupings import item_tree_rollup
from landtally.jobs import loading
from landtally.operators import partitioning, percentiles
from landtally.operators.cleaning import clean_facts
from landtally.operators.means import average_by_key
from landtally.quality.balances import world_total_check
from landtally.schema import FACT_KEY, RAW_SCHEMA
from landtally.session import session_settings
from landtally.storage.sizes import file_bytes
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    make_fact,
    get_final_plan,
    create_raw_facts_df,
    table,
)

FACTS = [
    make_fact(
        value=value,
        allrun=run,
        anyregion=region,
        item_ag=item,
        allscen3=f"s{scenario_index}",
    )
    for scenario_index in range(10)
    for run in ("r1", None)
    for region in ("World", "EUR", "ROW", None)
    for item in ("WHT", "RIC")
    for value in (float(scenario_index), 3.0, 3.0 if scenario_index else None)
]


@pytest.fixture
def facts(spark, tmp_path):
    create_raw_facts_df(spark, FACTS).write.parquet(f"{tmp_path}/facts")
    return clean_facts(spark.read.parquet(f"{tmp_path}/facts"))


def shrink_task_size(facts_df, monkeypatch):
    """Lower the target task size so the facts need more tasks than cores; return the task count."""
    task_bytes = file_bytes(facts_df) // (
        facts_df.sparkSession.sparkContext.defaultParallelism + 9
    )
    monkeypatch.setattr(partitioning, "STORED_TASK_BYTES", task_bytes)
    return math.ceil(file_bytes(facts_df) / task_bytes)


def get_shuffle_partition_counts(df):
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ", get_final_plan(df)
    )
    return list(map(int, partition_counts))


def test_file_bytes_counts_only_file_sources(spark, facts, tmp_path):
    assert file_bytes(facts) == sum(
        f.stat().st_size for f in tmp_path.glob("facts/part-*")
    )
    assert file_bytes(spark.createDataFrame([(1,)], "n int").where(col("n") > 0)) == 0


def test_mean_and_percentile_partitions_scale_with_input_size(
    spark, facts, monkeypatch
):
    expected = ensemble_spread(facts).collect()
    num_tasks = shrink_task_size(facts, monkeypatch)
    monkeypatch.setattr(percentiles, "GATHERED_TASK_ROWS", 4)
    assert get_shuffle_partition_counts(average_by_key(facts, FACT_KEY)) == [num_tasks]
    result_df = ensemble_spread(facts)
    assert get_shuffle_partition_counts(result_df) == [
        max(20, spark.sparkContext.defaultParallelism)
    ]
    assert len(expected) == 8
    assert_same_rows(result_df, expected)


def test_rollup_partitions_scale_with_input_size(spark, facts, monkeypatch):
    edges = [("WHT", "CER"), ("RIC", "CER"), ("CER", "ALL")]
    tree_df = table(spark, edges, "item string, parent_item string")
    expected = item_tree_rollup(facts, tree_df).collect()
    num_tasks = shrink_task_size(facts, monkeypatch)
    result_df = item_tree_rollup(facts, tree_df)
    assert (
        get_shuffle_partition_counts(result_df) == [num_tasks, num_tasks]
        and len(expected) == 160
    )
    assert_same_rows(result_df, expected)


def test_world_total_check_uses_one_shuffle_scaled_to_input_size(facts, monkeypatch):
    expected = world_total_check(facts).collect()
    num_tasks = shrink_task_size(facts, monkeypatch)
    result_df = world_total_check(facts)
    assert (
        get_shuffle_partition_counts(result_df) == [num_tasks] and len(expected) == 40
    )
    assert_same_rows(result_df, expected)


def test_clean_facts_are_sorted_within_partitions_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loading, "SORTED_TASK_ROWS", 500)
    num_rows = 2000 * spark.sparkContext.defaultParallelism
    rows = [make_fact(value=math.sin(n), allscen3=f"s{n % 7}") for n in range(num_rows)]
    pq.write_table(
        to_arrow_table(rows, RAW_SCHEMA), tmp_path / "in.parquet", row_group_size=250
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        loading.store_clean_facts(spark, f"{tmp_path}/in.parquet", str(tmp_path))
    part_files = tmp_path.glob("clean_facts.parquet/part-*")
    labels_per_file = [
        pq.read_table(part_file)["allscen3"].to_pylist() for part_file in part_files
    ]
    assert (
        sum(map(len, labels_per_file)) == num_rows
        and max(map(len, labels_per_file)) <= 1000
    )
    assert all(labels == sorted(labels) for labels in labels_per_file)
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
