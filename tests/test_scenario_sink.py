"""Tests for the per-scenario sink: per-file record limits, reruns, job failures and task retries."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from landtally.session import session_settings
from landtally.sinks import headed_files
from landtally.sinks.headed_files import WriteSummary
from landtally.sinks.scenario_csv import (
    read_by_scenario,
    scenario_folder,
    write_by_scenario,
)
from tests.support import (
    HEADER,
    INF,
    NAN,
    assert_same_rows,
    read_csv_records,
    report_row,
    reports,
)

FOUR_RECORDS_PER_FILE = {"spark.sql.files.maxRecordsPerFile": "4"}
TEN_ROWS = [report_row(float(n), item=f"two\nlines {n}") for n in range(10)]


def read_file_contents(directory: Path) -> dict[str, str]:
    file_paths = (path for path in directory.rglob("*") if path.is_file())
    return {
        path.relative_to(directory).as_posix(): path.read_text() for path in file_paths
    }


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_every_file_has_header_with_max_records_per_file(spark, tmp_path, batch_rows):
    arrow_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    with session_settings(spark, FOUR_RECORDS_PER_FILE | arrow_batch_conf):
        summary = write_by_scenario(reports(spark, TEN_ROWS), f"{tmp_path}/")
    assert summary == WriteSummary(outputs=1, files=3, records=10)
    record_counts = {
        name: text.count("LANDMODEL")
        for name, text in read_file_contents(tmp_path).items()
    }
    assert sorted(record_counts) == [f"label=S/part-0000{n}.csv" for n in range(3)]
    assert sorted(record_counts.values()) == [2, 4, 4]
    assert len(read_csv_records(tmp_path / "label=S")) == 10
    assert_same_rows(read_by_scenario(spark, f"{tmp_path}/"), TEN_ROWS)


@pytest.mark.parametrize("left", [0, 1, 5])
def test_rerun_with_fewer_rows_leaves_no_stale_rows(spark, tmp_path, left):
    full_df = reports(spark, TEN_ROWS)
    with session_settings(spark, FOUR_RECORDS_PER_FILE):
        write_by_scenario(full_df, f"{tmp_path}/")
        (tmp_path / "label=S/notes.csv").write_text("kept")
        write_by_scenario(reports(spark, TEN_ROWS[:left]), f"{tmp_path}/", full_df)
    assert len(read_csv_records(tmp_path / "label=S")) == left
    assert_same_rows(read_by_scenario(spark, f"{tmp_path}/"), TEN_ROWS[:left])
    assert (tmp_path / "label=S/notes.csv").read_text() == "kept"


def test_header_only_file_is_written_only_for_empty_scenario(spark, tmp_path):
    scenarios_df = reports(
        spark, [report_row(scenario=name) for name in ("S", "empty", "empty")]
    )
    summary = write_by_scenario(
        reports(spark, [report_row()]), f"{tmp_path}/", scenarios_df
    )
    assert summary == WriteSummary(outputs=2, files=2, records=1)
    record = '"LANDMODEL","S","EUR","WHT","Prod",2010,"1000 t",1.0'
    assert read_file_contents(tmp_path) == {
        "label=S/part-00000.csv": f"{HEADER}\n{record}\n",
        "label=empty/part-00000.csv": f"{HEADER}\n",
    }


def test_round_trip_is_lossless(spark, tmp_path):
    labels = [
        None,
        "",
        "NA",
        "~NA",
        " a ",
        "a+b",
        "a,b",
        '"',
        '""',
        "a\\",
        "a\nb",
        "a\r\n\nb",
    ]
    labels += ["\r", "\N{BYTE ORDER MARK}", "\0", "雑"]
    values = [None, NAN, INF, -INF, -0.0, 5e-324, 1.7976931348623157e308, 0.1 + 0.2]
    rows = [(*[label] * 5, None, label, None) for label in labels] + list(
        map(report_row, values)
    )
    prefix = f"{tmp_path}/50% [draft] #1?/v*_"
    assert (
        write_by_scenario(reports(spark, rows * 2), prefix).outputs == len(labels) + 1
    )
    actual = read_by_scenario(spark, prefix).collect()
    assert sorted(map(repr, actual)) == sorted(
        map(repr, reports(spark, rows * 2).collect())
    )
    assert len(read_csv_records(scenario_folder(spark, prefix, None))) == 2


def test_failed_write_leaves_existing_output_unchanged(spark, tmp_path, monkeypatch):
    def fail_after_staging(staged_files_df):
        assert staged_files_df.count() == 2
        raise OSError("made-up crash")

    write_by_scenario(reports(spark, TEN_ROWS), f"{tmp_path}/")
    original_contents = read_file_contents(tmp_path)
    rerun_df = reports(spark, [report_row(), report_row(scenario="new")])
    monkeypatch.setattr(headed_files, "checkpoint", fail_after_staging)
    with pytest.raises(OSError, match="made-up crash"):
        write_by_scenario(rerun_df, f"{tmp_path}/")
    assert read_file_contents(tmp_path) == original_contents


def test_missing_staged_file_fails_job(spark, tmp_path, monkeypatch):
    def point_to_missing_file(staged_files_df):
        return spark.createDataFrame(
            staged_files_df.withColumn("draft", lit("absent")).toArrow()
        )

    write_by_scenario(reports(spark, TEN_ROWS), f"{tmp_path}/")
    monkeypatch.setattr(headed_files, "checkpoint", point_to_missing_file)
    with pytest.raises(Exception, match="absent"):
        write_by_scenario(reports(spark, TEN_ROWS[:1]), f"{tmp_path}/")


def test_tasks_retried_after_writing_do_not_duplicate_rows(tmp_path, pytestconfig):
    command = [sys.executable, "-m", "tests.retried_export", str(tmp_path)]
    subprocess.run(
        command, cwd=pytestconfig.rootpath, check=True, capture_output=True, timeout=300
    )
    assert {path.name for path in tmp_path.glob("failed-*")} == {
        "failed-draft",
        "failed-publish",
    }
    scenario_dirs = sorted((tmp_path / "out").iterdir())
    assert [path.name for path in scenario_dirs] == [f"label=s{n}" for n in range(5)]
    values = [
        float(record[-1]) for path in scenario_dirs for record in read_csv_records(path)
    ]
    assert sorted(values) == list(range(100))
