"""Read and write CSV reports: dated folders of UTF-8 part files with headers, ordered by name."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landtally.schema import REPORT_COLUMNS, REPORT_SCHEMA
from landtally.sources.csv_blocks import parse_csv_lines, read_lines
from landtally.storage.sizes import source_bytes, split_bytes

HEADER = [name.capitalize() for name in REPORT_COLUMNS]
NUMBER_TYPES = {"year": "int", "value": "double"}

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Labels may contain line breaks, so reading a part file in several splits takes extra passes. To
# fit each file in one task, cap its rows at the number of long lines per split, within these bounds.
_LONG_LINE_BYTES = 128
_MIN_ROWS_PER_FILE = 10_000
_MAX_ROWS_PER_FILE = 1_000_000


def report_path(
    folder: str, name: str, suffix: str, job_date: date | None = None
) -> str:
    """Return ``<folder>/<YYYYMMDD>_<name>_<suffix>.csv``, using today's date by default."""
    return f"{folder.rstrip('/')}/{job_date or date.today():%Y%m%d}_{name}_{suffix}.csv"


def write_report(report: DataFrame, path: str) -> None:
    """Write a report in its current row order, overwriting any existing report at ``path``.

    Whitespace is preserved, strings are quoted where needed and embedded quotes are doubled. Null
    is written as an empty field and the empty string as ``""``. An empty report still has a header.
    """
    output_df = report.select(*REPORT_COLUMNS).toDF(*HEADER)
    rows_per_split = split_bytes(report.sparkSession) // _LONG_LINE_BYTES
    output_df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=min(
            max(rows_per_split, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE
        ),
    ).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_report`. The round trip is lossless.

    ``path`` may also be a single-file report, as submitted by other teams. Files that are too large
    for one task are parsed in blocks by :func:`parse_report`.
    """
    file_sizes = spark.read.format("binaryFile").load(path).select("length")
    max_bytes = split_bytes(spark)
    if (
        source_bytes(file_sizes) > max_bytes
        and not file_sizes.where(col("length") > max_bytes).isEmpty()
    ):
        return parse_report(read_lines(spark, path))
    reader = spark.read.schema(REPORT_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    # Empty fields are always read as null. A random ``nullValue`` stops ``""`` becoming null too.
    return reader.csv(path, nullValue=uuid.uuid4().hex)


def parse_report(lines: DataFrame, null_value: str = "") -> DataFrame:
    """Parse lines from report files of any size. Each file must have the template's header."""
    parsed_df = (
        parse_csv_lines(lines, HEADER, null_value).select(*HEADER).toDF(*REPORT_COLUMNS)
    )
    return parsed_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in NUMBER_TYPES.items()}
    )
