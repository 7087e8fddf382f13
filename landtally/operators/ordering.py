"""Global sorting and row numbering without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from landtally.schema import REPORT_COLUMNS, exclude_columns
from landtally.storage.workspace import checkpoint

POSITION = "_position"

# monotonically_increasing_id stores the row index in the low 33 bits and the partition ID above.
_ROW_BITS = 33


def with_position(df: DataFrame) -> DataFrame:
    """Add a unique, increasing ``POSITION`` column and checkpoint the result.

    Range partitioning never splits equal keys, so a skewed key would go to a single task. Using
    the position as the last sort key makes the sort balanced and stable. The checkpoint ensures
    that retried tasks see the same positions.
    """
    return checkpoint(df.withColumn(POSITION, monotonically_increasing_id()))


def sort_balanced(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort :func:`with_position` output ascending, nulls first, into evenly sized partitions."""
    return df.repartitionByRange(*order_by, POSITION).sortWithinPartitions(
        *order_by, POSITION
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort the rows and add a 1-based row number as the first column.

    Rows are numbered within each partition. Only partition counts are collected, for the offsets.
    """
    sorted_df = with_position(sort_balanced(with_position(df), order_by))
    partition_id = shiftright(POSITION, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    row_number = offset + col(POSITION).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def sort_by_scenario(report: DataFrame) -> DataFrame:
    """Sort a report by scenario, then by its other columns, and add line numbers."""
    order_by = ("scenario", *exclude_columns(REPORT_COLUMNS, "scenario"))
    return add_row_numbers(report.select(*REPORT_COLUMNS), order_by, "line_no")
