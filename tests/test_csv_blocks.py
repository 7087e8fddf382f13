"""Tests for block-wise reading of CSV files with quoted newlines. Malformed files are synthetic."""

import bz2
import csv
import gzip
import io
from random import Random

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from landtally import InputError, bind_columns, read_report, read_symbol, run_report
from landtally.session import session_settings
from landtally.sinks.report_csv import write_report
from landtally.sources import csv_blocks
from tests.support import INF, NAN, assert_same_rows, report_row, reports

FRAGMENTS = [
    "a",
    "bc",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    " ",
    '",\n"',
    "é",
    "雑",
    "\\",
]


def to_csv_bytes(records, **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue().encode()


def generate_records(seed, count):
    rng = Random(seed)
    labels = (
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6))) for _ in range(2 * count)
    )
    return [
        (next(labels) or None, str(index), next(labels) or None)
        for index in range(count)
    ]


@pytest.fixture
def read(spark):
    """Return a function that reads a dataset with a given block size."""

    def read_in_blocks(path, block_bytes):
        settings = {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.maxPartitionNum": "4",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
        with session_settings(spark, settings):
            return read_symbol(spark, str(path))

    return read_in_blocks


@pytest.fixture
def continued(monkeypatch):
    """Capture the mapping from each block that starts mid-record to that record's first block."""
    captured = {}
    original_fn = csv_blocks._continued_blocks
    monkeypatch.setattr(
        csv_blocks,
        "_continued_blocks",
        lambda x: captured.update(original_fn(x)) or captured,
    )
    return captured


@pytest.mark.parametrize(
    "block_bytes, dialect",
    [
        (7, {}),
        (100, {"quoting": csv.QUOTE_NOTNULL, "lineterminator": "\n"}),
        (10**6, {"quoting": csv.QUOTE_STRINGS}),
    ],
)
def test_records_are_independent_of_block_boundaries(
    read, tmp_path, continued, block_bytes, dialect
):
    header = ("a name\nof three\nlines", "n", "n")
    records = generate_records(block_bytes, 150)
    (tmp_path / "in.csv").write_bytes(to_csv_bytes([header, *records], **dialect))
    result_df = read(tmp_path / "in.csv", block_bytes)
    assert tuple(result_df.columns) == header
    assert_same_rows(result_df, records)
    assert bool(continued) == (block_bytes < 10**6)


def test_field_with_embedded_csv_can_span_many_blocks(read, tmp_path, continued):
    records = [("1", "before"), ("2", 'x,y\n3,""\n' * 200), ("4", "after")]
    (tmp_path / "in.csv").write_bytes(to_csv_bytes([("a", "b"), *records]).rstrip())
    assert_same_rows(read(tmp_path / "in.csv", 100), records)
    assert len(continued) > 20 and len(set(continued.values())) == 1


@pytest.mark.parametrize("label", ["one line", "two\nlines"])
def test_only_unquoted_empty_field_is_null(spark, tmp_path, label):
    (tmp_path / "in.csv").write_text(f'a,b,c,d\n,"",NA,"{label}"\n')
    assert_same_rows(
        read_symbol(spark, f"{tmp_path}/in.csv"), [(None, "", "NA", label)]
    )


def test_quote_in_unquoted_field_is_literal_without_multiline_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n1,5" pipe\n"2,",7" pipe\n3,hose\n')
    expected = [("1", '5" pipe'), ("2,", '7" pipe'), ("3", "hose")]
    assert_same_rows(read_symbol(spark, f"{tmp_path}/in.csv"), expected)


def test_stray_quote_before_multiline_field_on_same_line_raises(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n5" pipe,"x\ny,z"\n')
    with pytest.raises(InputError):
        read_symbol(spark, f"{tmp_path}/in.csv")


def test_header_and_quotes_are_parsed_per_file(read, tmp_path):
    encoders = {
        "csv": lambda data: "\N{BYTE ORDER MARK}\n".encode() + data + b"\n\n",
        "csv.gz": gzip.compress,
        "csv.bz2": bz2.compress,
    }
    expected = []
    for run, (suffix, encode) in enumerate(encoders.items()):
        records, partition_dir = (
            generate_records(run, 40),
            tmp_path / f"in.csv/run=r{run}",
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / f"part.{suffix}").write_bytes(
            encode(to_csv_bytes([("a", "n", "b"), *records]))
        )
        (partition_dir / "empty.csv").touch()
        expected += [(*record, f"r{run}") for record in records]
    result_df = read(tmp_path / "in.csv", 50)
    assert result_df.columns == ["a", "n", "b", "run"]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "damaged, message",
    [
        ('a,b\n1,"never\nclosed\n', "never closed"),
        ('a,b\n1,5" pipe\n2,7" pipe\n', "middle of a field"),
        ("a,b\n1,2,3\n", "Expected 2 columns, got 3"),
        (
            'a,b\n1,"a long label\nthat crosses a block",3\n',
            "Expected 2 columns, got 3",
        ),
        ("b,a\n1,2\n", "has the header"),
    ],
)
def test_malformed_file_raises_input_error(read, tmp_path, damaged, message):
    (tmp_path / "sound.csv").write_text('a,b\n1,"x\ny"\n')
    (tmp_path / "damaged.csv").write_text(damaged)
    with pytest.raises(InputError, match=f"^Failed to read OUTPUT_AG: .*{message}"):
        read(tmp_path / "*.csv", 12)


def test_large_single_file_report_is_read_by_multiple_tasks(spark, tmp_path):
    values = [None, NAN, -INF, 0.1 + 0.2]
    rows = [
        report_row(values[int(n) % 4], item=item, unit=unit)
        for item, n, unit in generate_records(1, 300)
    ]
    rows.append(report_row(model="", region="NA", year=None))
    write_report(reports(spark, rows).coalesce(1), f"{tmp_path}/report.csv")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        result_df = read_report(spark, f"{tmp_path}/report.csv")
    assert len(result_df.inputFiles()) > 2, "each parsing task stores one file"
    assert_same_rows(result_df, rows)


def test_single_csv_and_parquet_inputs_produce_same_report(spark, data_root, tmp_path):
    parquet_path = f"{data_root}/sf0.01/output_ag.parquet"
    csv_path = f"{tmp_path}/merged.csv"
    pyarrow.csv.write_csv(pq.read_table(parquet_path), csv_path)
    assert csv_blocks.has_quoted_line_break(spark, csv_path)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        parsed_df = read_symbol(spark, csv_path)
        csv_result = run_report(spark, csv_path, f"{tmp_path}/a")
    assert len(parsed_df.inputFiles()) > 8, "each parsing task stores one file"
    assert_same_rows(bind_columns(parsed_df), spark.read.parquet(parquet_path))
    parquet_result = run_report(spark, parquet_path, f"{tmp_path}/b")
    assert_same_rows(
        read_report(spark, csv_result.path), read_report(spark, parquet_result.path)
    )
