"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import csv
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landtally.operators.cleaning import clean_facts
from landtally.schema import DELIVERY_SCHEMA, RAW_SCHEMA, REPORT_SCHEMA
from landtally.sources.tables import SCHEMAS, table_path
from landtally.storage import files

HEADER = "Model,Scenario,Region,Item,Variable,Year,Unit,Value"
NAN, INF = float("nan"), float("inf")
NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"


def make_fact(var_id="Prod", var_unit="1000 t", value=1.0, **labels) -> dict:
    """Build a raw fact record from default values, overridden by ``labels``."""
    defaults = {
        "allrun": "r1",
        "var_id": var_id,
        "var_unit": var_unit,
        "anyregion": "EUR",
        "item_ag": "WHT",
        "allscen1": "SSP2",
        "allscen2": "REF",
        "allscen3": "BSALL",
        "scenyear": "2010",
        "value": value,
    }
    return defaults | labels


def report_row(value=1.0, **labels) -> dict:
    """Build a report template row from default values, overridden by ``labels``."""
    defaults = {
        "model": "LANDMODEL",
        "scenario": "S",
        "region": "EUR",
        "item": "WHT",
        "variable": "Prod",
        "year": 2010,
        "unit": "1000 t",
        "value": value,
    }
    return defaults | labels


def make_delivery(
    delivery_id: int, hour: int | None, withdrawn=False, **fields
) -> dict:
    """Build a delivery record for a fact computed at ``hour`` on a fixed date."""
    metadata = {
        "delivery_id": delivery_id,
        "computed_at": None if hour is None else datetime(2026, 3, 2, hour),
        "received_at": datetime(2026, 3, 2, hour or 0, 30),
        "withdrawn": withdrawn,
    }
    return metadata | make_fact(**fields)


def to_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def create_raw_facts_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, rows, RAW_SCHEMA)


def create_cleaned_facts_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return clean_facts(create_raw_facts_df(spark, rows))


def reports(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, rows, REPORT_SCHEMA)


def create_deliveries_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, rows, DELIVERY_SCHEMA)


def read_csv_records(report_dir: str | Path) -> list[list[str]]:
    """Read the records from a report's part files in order, asserting each starts with the header."""
    records = []
    for part_file in sorted(Path(report_dir).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            assert file.readline() == f"{HEADER}\n"
            records += csv.reader(file, strict=True)
    return records


@contextmanager
def crashing_commit(number: int, committed: bool = False) -> Iterator[None]:
    """Expect an injected crash just before the n-th table commit, or just after if ``committed``."""
    original_publish = files.publish_text
    call_counter = count(1)

    def publish_or_crash(*args):
        should_crash = next(call_counter) == number
        if committed or not should_crash:
            original_publish(*args)
        if should_crash:
            raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(files, "publish_text", publish_or_crash)
        yield


def run_sql(
    sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates, with a 1e-9 tolerance for doubles."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_final_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def stage_metrics(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc._jsc.sc().statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stages += map(
        status_store.lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds()},
    )


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    tuples = (tuple(row.values() if isinstance(row, Mapping) else row) for row in rows)
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if value is None:
        return 0, 0
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return 1, value


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
