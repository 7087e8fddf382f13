"""Read model output whose layout is not known in advance."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from landtally.errors import InputError, MalformedCsvError
from landtally.sinks.tables import write_table
from landtally.sources.csv_blocks import (
    has_quoted_line_break,
    parse_csv_lines,
    read_lines,
)
from landtally.sources.layouts import bind_columns
from landtally.storage import files
from landtally.storage.sizes import source_bytes
from landtally.storage.workspace import work_folder

FACT_SYMBOL = "OUTPUT_AG"

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # An empty field is always null. A random nullValue stops ``""`` from being read as null too.
    "nullValue": uuid.uuid4().hex,
    # Fail the job on a mismatched header or a record with the wrong number of fields.
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_SCAN_FAILURE_MARKER = "[FAILED_READ_FILE"


def read_symbol(spark: SparkSession, path: str, symbol: str = FACT_SYMBOL) -> DataFrame:
    """Read one symbol of the model output, keeping its exported columns.

    ``path`` is either the symbol's Parquet or CSV dataset, or a directory with one dataset per
    symbol, such as ``output_ag.parquet``. CSV columns are read as strings: an empty field is null
    and ``""`` is the empty string. Large files are read in parallel, even if labels contain line
    breaks. Multiline CSV is parsed eagerly into shared storage; see :func:`parse_csv_lines`.
    """
    return _open_dataset(spark, path, symbol)[0]


def read_raw_facts(
    spark: SparkSession,
    path: str,
    bind: Callable[[DataFrame], DataFrame] = bind_columns,
) -> DataFrame:
    """Read an export's raw facts, materializing CSV as Parquet so repeated scans are cheap."""
    export_df, is_parsed = _open_dataset(spark, path, FACT_SYMBOL)
    raw_df = bind(export_df)
    with scanning():
        return (
            raw_df
            if is_parsed
            else write_table(raw_df, work_folder(spark, "parsed"), "raw_facts")
        )


def stored_bytes(spark: SparkSession, path: str, symbol: str = FACT_SYMBOL) -> int:
    """Return the total size of a symbol's files without reading them."""
    with opening(symbol):
        return source_bytes(spark.read.text(_find_dataset(spark, path, symbol)))


@contextmanager
def opening(symbol: str = FACT_SYMBOL) -> Iterator[None]:
    """Re-raise any Spark or CSV parsing error inside the block as an ``InputError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError, MalformedCsvError) as error:
        raise InputError(
            f"Failed to read {symbol}: {_extract_error_cause(error)}"
        ) from error


@contextmanager
def scanning(symbol: str = FACT_SYMBOL) -> Iterator[None]:
    """Re-raise file read errors that only surface at scan time as an ``InputError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if _SCAN_FAILURE_MARKER not in str(error):
            raise
        raise InputError(
            f"Failed to read {symbol}: {_extract_error_cause(error)}"
        ) from error


def _open_dataset(
    spark: SparkSession, path: str, symbol: str
) -> tuple[DataFrame, bool]:
    """Return the symbol's DataFrame and whether it can be scanned without parsing CSV."""
    with opening(symbol):
        dataset_path = _find_dataset(spark, path, symbol)
        if not dataset_path.lower().endswith(_CSV_SUFFIXES):
            return spark.read.parquet(dataset_path), True
        if has_quoted_line_break(spark, dataset_path):
            return parse_csv_lines(read_lines(spark, dataset_path)), True
        return spark.read.options(**_CSV_OPTIONS).csv(dataset_path), False


def _find_dataset(spark: SparkSession, path: str, symbol: str) -> str:
    dataset, suffixes = path.rstrip("/"), (".parquet", *_CSV_SUFFIXES)
    if not dataset.lower().endswith(suffixes):
        candidates = [
            f"{dataset}/{name}{ext}"
            for name in (symbol.lower(), symbol)
            for ext in suffixes
        ]
        dataset = next((p for p in candidates if files.exists(spark, p)), dataset)
    if not files.glob_exists(spark, dataset):
        raise InputError(f"Failed to read {symbol}: there is nothing at {dataset}")
    return dataset


def _extract_error_cause(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("\n")[0]
