"""Load many CSV exports at once, mapping each file's columns from its own header.

Exports are represented as a DataFrame of lines: ``file_id``, ``line_no`` (1 is the header) and
``line_text``. Headers are parsed into a lookup of field positions and joined to the lines, so a
large file can be parsed in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    transform,
    try_element_at,
    when,
)

from landtally.functions.labels import is_listed
from landtally.functions.numbers import to_value, to_year
from landtally.functions.records import split_record
from landtally.operators.joins import materialize_lookup
from landtally.schema import DIMENSIONS, RAW_COLUMNS, RAW_LABELS
from landtally.sources.layouts import ANONYMOUS_PREFIX, HEADER_NAMES, REQUIRED_COLUMNS
from landtally.sources.model_output import opening
from landtally.storage.workspace import checkpoint

SUPPORTED_LAYOUTS = ("anonymous", "labelled")


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` with per-file line numbers. ``file_id`` is the file's path.

    Large files are read in blocks. Lines are numbered within each block and then offset by a
    running total of block line counts, so only those counts need sorting per file.
    """
    block_key = ["file_id", "block"]
    with opening():
        text_df = spark.read.text(path)
    lines = checkpoint(
        text_df.select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("id"),
            col("value").alias("line_text"),
        )
    )
    block_sizes = lines.groupBy(*block_key).agg(
        F.max("id").alias("last_id"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = block_sizes.select(
        *block_key, (last_line_no - col("last_id")).alias("shift")
    )
    return lines.join(materialize_lookup(offsets), block_key).select(
        "file_id", (col("id") + col("shift")).alias("line_no"), "line_text"
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Return each file's layout or header error, missing columns, and column and data line counts."""
    line_counts = lines.groupBy("file_id").agg(
        count_if(col("line_no") > 1).alias("data_lines")
    )
    return line_counts.join(_parse_headers(lines), "file_id", "left").select(
        "file_id",
        coalesce("layout", lit("no_header")).alias("layout"),
        "missing",
        "column_count",
        "data_lines",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and, when that is ``ok``, typed fact columns.

    The other statuses are ``bad_header``, ``blank`` and ``malformed``. Labels are not trimmed.
    """
    headers = _parse_headers(lines).drop("missing")
    status = (
        when(~is_listed(col("layout"), SUPPORTED_LAYOUTS), "bad_header")
        .when(col("line_text") == "", "blank")
        .when(array_size("fields") == col("column_count"), "ok")
        .otherwise("malformed")
    )
    validated_df = (
        lines.where(col("line_no") > 1)
        .join(materialize_lookup(headers), "file_id", "left")
        .withColumn("fields", split_record(col("line_text")))
        .withColumn("status", status)
    )
    masked_df = validated_df.withColumn(
        "fields", when(col("status") == "ok", col("fields"))
    )
    return masked_df.withColumns(
        {name: _get_field(name) for name in RAW_COLUMNS}
    ).select(
        "file_id",
        "line_no",
        "status",
        "allrun",
        *DIMENSIONS,
        to_year(col("scenyear")).alias("year"),
        to_value(col("value")).alias("value"),
        "line_text",
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return a row per parsable header, with each column's 1-based position in ``<column>_at``."""
    headers = (
        lines.where((col("line_no") == 1) & (col("line_text") != ""))
        .select("file_id", split_record(col("line_text")).alias("names"))
        .where(col("names").isNotNull())
        .withColumns({f"{name}_at": _first_position(name) for name in RAW_COLUMNS})
    )
    placeholders = F.filter(
        F.slice("names", 1, len(RAW_LABELS)),
        lambda name: name.startswith(ANONYMOUS_PREFIX),
    )
    missing_names = [
        when(isnull(f"{name}_at"), HEADER_NAMES[name][0]) for name in REQUIRED_COLUMNS
    ]
    annotated_df = headers.withColumns(
        {
            "column_count": size("names"),
            "anonymous": size(placeholders) == len(RAW_LABELS),
            "absent": concat_ws(",", *missing_names),
        }
    )
    is_anonymous = col("anonymous")
    has_missing_columns = col("absent") != ""
    layout = (
        when(is_anonymous & (col("column_count") == len(RAW_COLUMNS)), "anonymous")
        .when(is_anonymous, "wrong_width")
        .when(has_missing_columns, "missing_columns")
        .otherwise("labelled")
    )
    positions = [
        when(is_anonymous, position).otherwise(col(f"{name}_at")).alias(f"{name}_at")
        for position, name in enumerate(RAW_COLUMNS, start=1)
    ]
    missing = when(~is_anonymous & has_missing_columns, col("absent"))
    return annotated_df.select(
        "file_id",
        layout.alias("layout"),
        missing.alias("missing"),
        "column_count",
        *positions,
    )


def _get_field(column: str) -> Column:
    """Return the field at the header's position for ``column``, or null if it is empty."""
    text = try_element_at("fields", f"{column}_at")
    return when(text != "", text)


def _first_position(column: str) -> Column:
    matches = transform("names", lambda name: name.isin(*HEADER_NAMES[column]))
    return nullif(array_position(matches, True), lit(0)).cast("int")
