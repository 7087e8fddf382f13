"""Tests for the streaming consumers, including restarts between and within micro-batches."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landtally import load_profile
from landtally.schema import DELIVERY_SCHEMA
from landtally.streaming import consumers, queries
from landtally.streaming.feed import (
    run_available_now,
    deduplicate_stream,
    read_feed,
    replay_feed,
)
from tests.support import (
    NAN,
    to_arrow_table,
    assert_same_rows,
    crashing_commit,
    create_deliveries_df,
    make_delivery,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes deliveries to a new feed file and returns the feed stream."""
    feed_dir = tmp_path / "feed"
    file_counter = count()
    feed_dir.mkdir()

    def append_deliveries(*rows):
        pq.write_table(
            to_arrow_table(rows, DELIVERY_SCHEMA),
            feed_dir / f"{next(file_counter)}.parquet",
        )
        return read_feed(spark, str(feed_dir), batch_bytes=1)

    return append_deliveries


def count_rows_written(table_dir: Path) -> int:
    return sum(
        pq.read_metadata(part_file).num_rows
        for part_file in table_dir.glob("data/*/*.parquet")
    )


@pytest.mark.parametrize("batch_bytes, expected", [(1 << 30, 3), (1, 6)])
def test_replay_feed_limits_batch_size(spark, tmp_path, batch_bytes, expected):
    deliveries_df = create_deliveries_df(
        spark, [make_delivery(n, 8) for n in range(12)]
    )
    source_df = (
        deliveries_df.coalesce(1)
        if expected == 3
        else deliveries_df.repartitionByRange(6, "delivery_id")
    )
    batches = []
    writer = replay_feed(source_df, f"{tmp_path}/feed", batch_bytes).writeStream
    writer = writer.foreachBatch(lambda batch_df, _: batches.append(batch_df.collect()))
    run_available_now(spark, writer, f"{tmp_path}/checkpoint", state_partitions=1)
    assert len(batches) == expected
    assert_same_rows([row for batch in batches for row in batch], source_df)


def test_report_rows_are_appended_once_per_delivery_and_rule(spark, arrive, tmp_path):
    def consume(*rows):
        report_df = consumers.consume_report_rows(
            arrive(*rows), load_profile(spark), str(tmp_path)
        )
        return report_df.select("delivery_id", "variable", "value")

    original = make_delivery(1, 8, var_id="FRTIN")
    skipped = [
        make_delivery(2, 8, withdrawn=True),
        make_delivery(3, 8, anyregion="ROW"),
    ]
    assert_same_rows(consume(original, original, *skipped), [(1, "FRTIN", 1.0)])
    correction = make_delivery(4, 9, var_id="FRTIN", value=None)
    assert_same_rows(
        consume(correction, original), [(1, "FRTIN", 1.0), (4, "FRTIN", None)]
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_current_facts_recover_from_mid_batch_crash(arrive, tmp_path, committed):
    def consume(*rows):
        current_df = consumers.consume_current_facts(
            arrive(*rows), str(tmp_path), partitions=2
        )
        return current_df.select("allrun", "delivery_id", "withdrawn", "versions")

    original = make_delivery(1, 8)
    consume(original, make_delivery(2, 8, allrun=None))
    with crashing_commit(1, committed):
        consume(make_delivery(3, 9, withdrawn=True), original)
    assert_same_rows(
        consume(make_delivery(4, 7)), [("r1", 3, True, 3), (None, 2, False, 1)]
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_superseded_values_are_removed_from_totals_and_state(
    spark, arrive, tmp_path, committed
):
    rulebook = load_profile(spark).rulebook

    def consume(*rows):
        totals_df = consumers.consume_rule_totals(
            arrive(*rows), rulebook, str(tmp_path), partitions=2
        )
        return totals_df.select("var_id", "value", "source_rows")

    first_batch = [
        make_delivery(1, 8, var_id="food", value=NAN),
        make_delivery(2, 8, var_id=" food", value=2.0),
        make_delivery(3, 8, var_id="FRTIN", allscen3="other"),
    ]
    assert_same_rows(consume(*first_batch), [("FOOD", NAN, 2), ("FRTN", 1.0, 1)])
    with crashing_commit(1, committed):
        consume(make_delivery(4, 9, var_id="food", value=5.0))
    withdrawal = make_delivery(5, 9, withdrawn=True, var_id="FRTIN", allscen3="other")
    assert_same_rows(consume(withdrawal), [("FOOD", 7.0, 2)])
    outdated = [*first_batch, make_delivery(6, None, var_id="food", value=None)]
    corrections = [
        make_delivery(n, 8, var_id=" food", value=float(n)) for n in range(7, 30_001)
    ]
    assert_same_rows(consume(*outdated, *corrections), [("FOOD", 30_005.0, 2)])
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoints/totals")
    assert_same_rows(
        state_df.selectExpr("size(value.groupState.members)"), [(2,), (1,)]
    )


def test_late_deliveries_are_counted_in_their_event_time_window(arrive, tmp_path):
    def consume(*rows):
        return consumers.consume_run_progress(
            arrive(*rows), str(tmp_path), partitions=2
        )

    on_time = make_delivery(1, 8) | {"received_at": datetime(2026, 3, 2, 9)}
    consume(on_time, make_delivery(2, 23), make_delivery(3, None))
    late = make_delivery(4, 8, withdrawn=True, allrun="r1\t") | {
        "received_at": datetime(2026, 3, 20)
    }
    assert_same_rows(
        consume(late, on_time),
        [
            ("r1", datetime(2026, 3, 2, 8), 2, 1, 1, datetime(2026, 3, 20)),
            ("r1", datetime(2026, 3, 2, 23), 1, 0, 0, datetime(2026, 3, 2, 23, 30)),
        ],
    )


def test_rows_written_equal_rows_delivered_for_single_run(spark, arrive, tmp_path):
    for batch_index in range(20):
        delivery_ids = range(50 * batch_index, 50 * batch_index + 50)
        feed_df = arrive(
            *(
                make_delivery(n, 8, var_id="food", item_ag=f"i{n % 900}")
                for n in delivery_ids
            )
        )
    current_df = consumers.consume_current_facts(feed_df, str(tmp_path), partitions=2)
    assert_same_rows(current_df.select("delivery_id"), [(n,) for n in range(100, 1000)])
    totals_df = consumers.consume_rule_totals(
        feed_df, load_profile(spark).rulebook, str(tmp_path), 2
    )
    assert_same_rows(totals_df.select("value"), [(1.0,)] * 900)
    for table_name in ("current_facts", "totals"):
        assert count_rows_written(tmp_path / table_name) == 1000


def test_state_partition_count_scales_with_feed_size(
    spark, hostile_dir, tmp_path, monkeypatch
):
    feed_bytes = Path(hostile_dir, "fact_deliveries.parquet").stat().st_size
    monkeypatch.setattr(
        "landtally.streaming.feed._STATE_PARTITION_BYTES", feed_bytes // 11 + 1
    )
    monkeypatch.setattr(queries, "work_folder", lambda *_: str(tmp_path))
    queries.stream_report_rows(spark, hostile_dir)
    assert len(list(tmp_path.glob("checkpoints/report_rows/state/0/[0-9]*"))) == 11


def test_duplicates_are_dropped_before_the_stateful_operator(arrive, tmp_path):
    feed_df = arrive(
        *[make_delivery(1, 8)] * 30_000, *(make_delivery(n, 8) for n in range(2, 101))
    )
    writer = deduplicate_stream(feed_df, ["delivery_id"]).writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    state_metrics = query.recentProgress[0].stateOperators[0]
    assert (
        state_metrics.numRowsUpdated == 100
        and state_metrics.customMetrics["numDroppedDuplicateRows"] < 10
    )
