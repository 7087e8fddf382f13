"""Reassemble multiline records in CSV exports, tolerating malformed lines.

Only a line with an odd number of quotes can start or end a multiline record, so only these
*boundary lines* are sorted per file. In a well-formed file they alternate between opening and
closing a record. One stray quote would invert that parity for the rest of the file, so parity is
counted from the last unambiguous boundary line: ``a,"b`` can only open a record, ``b",c`` can only
close one, and ``5" pipe`` can do neither.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from landtally.functions.records import (
    can_end_record,
    has_odd_quotes,
    has_unclosed_quoted_field,
)
from landtally.operators.joins import materialize_lookup
from landtally.operators.running import WINDOW_ROWS, Grouping
from landtally.storage.workspace import checkpoint

MAX_RECORD_LINES = 10_000


def merge_multiline_records(
    lines: DataFrame, max_lines: int = MAX_RECORD_LINES, window_rows: int = WINDOW_ROWS
) -> DataFrame:
    """Merge the lines of each multiline record into one row, keeping its first line number.

    Line breaks inside fields are normalized to line feeds. A line whose quote is not closed within
    ``max_lines`` is treated as malformed. Malformed lines remain separate rows and are never merged
    with valid lines. A file with more than ``window_rows`` boundary lines is sorted across several
    tasks. ``lines`` is scanned more than once, so it should be materialized first.
    """
    join_key = ["file_id", "line_no"]
    line_no = col("line_no")
    spans = _find_record_spans(lines, window_rows).where(
        line_no - col("first") < max_lines
    )
    span_lines = materialize_lookup(
        spans.withColumn("line_no", explode(sequence("first", line_no)))
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged_df = (
        lines.join(span_lines, join_key)
        .groupBy("file_id", "first")
        .agg(array_join(sorted_lines, "\n").alias("line_text"))
        .withColumnRenamed("first", "line_no")
    )
    return lines.join(span_lines, join_key, "left_anti").unionByName(merged_df)


def _find_record_spans(lines: DataFrame, window_rows: int) -> DataFrame:
    """Return the start line (``first``) and end line (``line_no``) of each multiline record."""
    text, can_open, can_close, index = map(
        col, ("line_text", "opens", "closes", "turn")
    )
    flags = has_unclosed_quoted_field(text).alias("opens"), can_end_record(text).alias(
        "closes"
    )
    boundaries = checkpoint(
        lines.where(has_odd_quotes(text)).select("file_id", "line_no", *flags)
    )
    by_file = Grouping.measured(boundaries, ["file_id"], window_rows)
    order_by = ["line_no"]

    boundaries = by_file.with_preceding(
        boundaries, "turn", "sum", lit(1), order_by
    ).fillna({"turn": 0})
    boundaries = by_file.with_preceding(
        boundaries, "first", "max", col("line_no"), order_by
    )
    # Parity resets at an open-only line's own index, or just after a line that cannot open a record.
    reset_index = when(~can_open, index + 1).when(~can_close, index)
    boundaries = by_file.with_preceding(
        boundaries, "outside_at", "max", reset_index, order_by
    )
    in_quotes = (index - zeroifnull("outside_at")) % 2 == 1
    return boundaries.where(in_quotes & can_close).select("file_id", "first", "line_no")
