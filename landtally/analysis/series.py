"""Time series calculations: growth, interpolation and trends.

Duplicates are averaged before windowing, so each window partition has one row per year,
regardless of how many duplicates the input contains.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    var_pop,
    when,
)

from landtally.operators.means import average_report_values
from landtally.schema import SERIES_KEY

BASE_YEAR = 2020
FIVE_YEAR_GRID = range(2000, 2101, 5)


def compute_series_growth(reports: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Index each value to ``base_year`` and compute annual growth since the previous point."""
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    series_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = col("value")
    previous_value = col("previous_value")
    points = average_report_values(reports).withColumns(
        {
            "base_value": F.max(when(col("year") == base_year, value)).over(
                series_window
            ),
            "previous_year": lag("year").over(year_window),
            "previous_value": lag(value).over(year_window),
        }
    )
    growth_factor = F.pow(
        value / previous_value, 1 / _years_between("previous_year", "year")
    )
    return points.select(
        *SERIES_KEY,
        "year",
        "value",
        try_divide(100 * value, "base_value").alias(f"index_{base_year}"),
        "previous_year",
        when((value > 0) & (previous_value > 0), growth_factor).alias("growth_factor"),
    )


def interpolate_years(reports: DataFrame, grid: range = FIVE_YEAR_GRID) -> DataFrame:
    """Linearly interpolate each series onto the years in ``grid``, without extrapolating.

    Each known point is exploded into the grid years in ``[from_year, to_year)``.
    """
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    segments = average_report_values(reports).select(
        *SERIES_KEY,
        col("year").cast("long").alias("from_year"),
        col("value").alias("from_value"),
        lead("year").over(year_window).alias("to_year"),
        lead("value").over(year_window).alias("to_value"),
    )
    start_index = greatest(ceil((col("from_year") - grid.start) / grid.step), lit(0))
    first_year = grid.start + grid.step * start_index
    last_year = least(coalesce(col("to_year") - 1, "from_year"), lit(grid[-1]))
    years = when(
        first_year <= last_year,
        sequence(first_year, last_year, lit(grid.step).cast("long")),
    )

    is_interpolated = col("year") != col("from_year")
    fraction = _years_between("from_year", "year") / _years_between(
        "from_year", "to_year"
    )
    interpolated_value = (
        col("from_value") + (col("to_value") - col("from_value")) * fraction
    )
    return segments.withColumn("year", explode(years)).select(
        *SERIES_KEY,
        col("year").cast("int"),
        when(is_interpolated, interpolated_value)
        .otherwise(col("from_value"))
        .alias("value"),
        is_interpolated.alias("interpolated"),
    )


def fit_series_trends(reports: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Fit a least-squares line, with R-squared, to each series that has at least three points."""
    value = col("value")
    year_offset = col("year").cast("double") - base_year
    is_constant = F.min(value) == F.max(value)
    slope = regr_slope(value, year_offset)
    intercept = when(is_constant, F.min(value)).otherwise(
        regr_intercept(value, year_offset)
    )
    r_squared = try_divide(slope * covar_pop(value, year_offset), var_pop(value))
    return (
        average_report_values(reports)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("points"),
            when(is_constant, 0.0).otherwise(slope).alias("slope"),
            intercept.alias(f"level_{base_year}"),
            when(~is_constant, r_squared).alias("r_squared"),
        )
        .where(col("points") >= 3)
    )


def _years_between(start_col: str, end_col: str) -> Column:
    return col(end_col).cast("long") - col(start_col)
