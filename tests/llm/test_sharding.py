import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landtally.errors import ConcurrentWriteError
from landtally.llm.sharding import (
    read_shards,
    rebalance_shards,
    record_size,
    route_documents,
    write_shards,
)
from landtally.llm.slot_map import UNASSIGNED, SlotMap, publish_slot_map, read_slot_map
from landtally.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ROWS = [make_doc(n, generate_text(n % 1500, 5 + n % 50)) for n in range(2000)]


def get_shard_assignments(spark, path, **options):
    assignments = (
        read_shards(spark, str(path), **options)
        .withColumn("size", record_size())
        .toPandas()
    )
    for _, shard in assignments.groupby("shard"):
        assert sorted(shard["position"]) == list(range(len(shard)))
    return assignments.set_index("doc_id").sort_index()


def assert_shards_balanced(assignments, n_shards):
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(n_shards))
    assert shard_sizes.max() - shard_sizes.min() <= 0.01 * shard_sizes.mean()


def build_initial_slot_map(slot_sizes, n_shards):
    return SlotMap(
        0, 1, [UNASSIGNED] * len(slot_sizes), slot_sizes, slot_sizes, []
    ).rebalanced(n_shards, 0.01)


@given(
    st.lists(st.integers(0, 10**6), min_size=1, max_size=80), *[st.integers(1, 12)] * 2
)
def test_shard_skew_is_within_tolerance_or_one_slot(
    slot_sizes, old_n_shards, new_n_shards
):
    for slot_map in (
        initial_map := build_initial_slot_map(slot_sizes, old_n_shards),
        initial_map.rebalanced(new_n_shards, 0.01),
    ):
        shard_sizes = slot_map.shard_bytes()
        assert len(shard_sizes) == slot_map.n_shards and shard_sizes.sum() == sum(
            slot_sizes
        )
        assert np.ptp(shard_sizes) <= max(*slot_sizes, 0.01 * shard_sizes.mean())


@pytest.mark.parametrize(
    "n_shards, least", [(40, 0), (41, 1 / 41), (39, 1 / 40), (80, 1 / 2)]
)
def test_rebalance_data_movement_is_near_minimal(n_shards, least):
    slot_sizes = np.random.default_rng(0).poisson(30, 8192) * 10**9
    initial_map = build_initial_slot_map(slot_sizes.tolist(), 40)
    moved_slots = initial_map.rebalanced(n_shards, 0.01).moved_slots(initial_map)
    assert slot_sizes[moved_slots].sum() / slot_sizes.sum() <= 1.1 * least


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, tmp_path):
    slot_map = write_shards(create_documents_df(spark, ROWS), str(tmp_path), n_shards=6)
    before = get_shard_assignments(spark, tmp_path)
    assert_shards_balanced(before, 6)
    assert before.groupby("text")["shard"].nunique().max() == 1
    parquet_records = (
        pq.read_table(tmp_path / "records").to_pandas().set_index("doc_id").sort_index()
    )
    assert parquet_records.astype({"shard": "int32"}).equals(
        before[parquet_records.columns]
    )
    routed_df = route_documents(
        create_documents_df(spark, ROWS).repartition(3), slot_map
    )
    assert_same_rows(routed_df.select("doc_id", "shard"), before["shard"].items())

    original_files = set(tmp_path.glob("records/*/*"))
    rebalanced_map = rebalance_shards(spark, str(tmp_path), n_shards=7)
    after = get_shard_assignments(spark, tmp_path)
    assert_shards_balanced(after, 7)
    moved_rows = after[after["shard"] != before["shard"]]
    assert set(moved_rows["virtual_slot"]) == set(rebalanced_map.moved_slots(slot_map))
    assert moved_rows["size"].sum() < 1.1 * after["size"].sum() / 7
    assert original_files == set(tmp_path.glob("records/*/*"))
    assert get_shard_assignments(spark, tmp_path, shards=[6]).equals(
        after[after["shard"] == 6]
    )
    assert get_shard_assignments(spark, tmp_path, version=1).equals(before)
    with pytest.raises(ConcurrentWriteError):
        publish_slot_map(spark, f"{tmp_path}/maps", rebalanced_map)


def test_skewed_text_is_distributed_and_shards_are_written_by_multiple_tasks(
    spark, tmp_path
):
    duplicates = [make_doc(-n, generate_text("copied", 30)) for n in range(1, 1001)]
    settings = {
        "files.maxPartitionBytes": "20k",
        "adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    ):
        slot_map = write_shards(
            create_documents_df(spark, ROWS + duplicates), str(tmp_path), n_shards=6
        )
    assignments = get_shard_assignments(spark, tmp_path)
    assert_shards_balanced(assignments, 6)
    assert len(slot_map.spread_texts) == 1 and len(assignments) == 3000
    assert all(
        len([*shard_dir.glob("*.parquet")]) > 1
        for shard_dir in tmp_path.glob("records/shard=*")
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    documents_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    write_shards(documents_df, str(tmp_path), n_shards=40)
    stored_df = read_shards(spark, str(tmp_path)).drop(
        "virtual_slot", "position", "shard"
    )
    assert_same_rows(stored_df, documents_df.drop("position", "shard"))
    expected_sizes = [len((row[1] or "").encode()) + 16 for row in EDGE_CASE_ROWS]
    assert sorted(get_shard_assignments(spark, tmp_path)["size"]) == sorted(
        expected_sizes
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_slot_map(spark, f"{tmp_path}/maps")
    write_shards(create_documents_df(spark, []), str(tmp_path), n_shards=3)
    with pytest.raises(Exception, match="already exists"):
        write_shards(create_documents_df(spark, ROWS[:1]), str(tmp_path), n_shards=3)
    assert read_shards(spark, str(tmp_path)).collect() == []
