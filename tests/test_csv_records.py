"""Tests for reassembling multiline records in CSV exports. Malformed lines are synthetic."""

import csv
import io
from random import Random

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from landtally import build_report, load_profile, read_report
from landtally.cli import main
from landtally.session import session_settings
from landtally.sources.csv_records import merge_multiline_records
from landtally.sources.layouts import HEADER_NAMES
from landtally.sources.tables import SCHEMAS
from tests.support import assert_same_rows, table

FRAGMENTS = ["a", ",", '"', '""', "\n", "\n\n", " ", '",\n"', "é"]


def generate_records(seed, count):
    rng = Random(seed)
    for _ in range(count):
        buffer = io.StringIO()
        fields = (
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 4))) for _ in range(3)
        )
        csv.writer(buffer).writerow(fields)
        yield buffer.getvalue().removesuffix("\r\n")


def assert_records_are_restored(spark, files, **options):
    lines, expected = [], []
    for file_id, records in enumerate(files):
        line_no = 1
        for record in records:
            expected.append((file_id, line_no, record))
            lines += [
                (file_id, *line) for line in enumerate(record.split("\n"), line_no)
            ]
            line_no += record.count("\n") + 1
    Random(0).shuffle(lines)
    merged_df = merge_multiline_records(
        table(spark, lines, SCHEMAS["export_lines"]), **options
    )
    assert_same_rows(merged_df, expected)


@pytest.mark.parametrize("window_rows", [50, 10**6])
def test_restores_all_records_of_well_formed_files(spark, window_rows):
    files = [generate_records(1, 400), generate_records(2, 10), ["plain", "", '"a",b']]
    assert_records_are_restored(spark, files, window_rows=window_rows)


def test_malformed_line_does_not_corrupt_valid_records(spark):
    valid_records = ["a,b", '1,"x\n\ny"', '2,"\n",z', "c,d"]
    malformed_lines = ['3,5" pipe', '4,"cut off', 'lost start",5']
    files = [[*valid_records, line, *valid_records, line] for line in malformed_lines]
    assert_records_are_restored(
        spark, [*files, ['6,"end of one file'], ['start of the next",7']]
    )


def test_record_exceeding_max_lines_is_not_merged(spark):
    records = ['1,"a\nb\nc"', '2,"a', "b", "c", 'd"', '3,"a\nb"']
    assert_records_are_restored(spark, [records], max_lines=3)


def test_empty_input_returns_no_records(spark):
    assert_records_are_restored(spark, [])


def test_multiline_csv_exports_and_parquet_produce_same_report(
    spark, data_root, tmp_path
):
    parquet_path = f"{data_root}/sf0.01/output_ag.parquet"
    exports_dir = tmp_path / "exports"
    facts = pq.read_table(parquet_path)
    named_table = facts[:20_000].rename_columns(
        [HEADER_NAMES[x][0] for x in facts.column_names]
    )
    placeholder_table = facts[20_000:].rename_columns([f"uni_{n}" for n in range(10)])
    exports_dir.mkdir()
    for name, part in (
        ("a", named_table.select(range(9, -1, -1))),
        ("b", placeholder_table),
    ):
        value_col = next(field.name for field in part.schema if field.type == "double")
        value_strings = [
            str(x).replace("inf", "Inf").replace("nan", "NaN") for x in part[value_col]
        ]
        part = part.set_column(
            part.column_names.index(value_col), value_col, [value_strings]
        )
        pyarrow.csv.write_csv(part, exports_dir / f"{name}.csv")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        assert (
            main(["exports", str(exports_dir), str(tmp_path), "--date", "2026-03-02"])
            == 0
        )
    assert not (tmp_path / "loaded_exports.parquet/outcome=quarantine").exists()
    # Empty labels in these exports are read as null, whether quoted or not.
    assert_same_rows(
        read_report(spark, f"{tmp_path}/20260302_LANDMODEL_template.csv"),
        build_report(
            spark.read.parquet(parquet_path).replace("", None), load_profile(spark)
        ),
    )
