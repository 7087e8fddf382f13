"""Detect outliers and missing years in time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_min,
    col,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    when,
)

from landtally.functions.numbers import is_finite
from landtally.operators.joins import null_safe_join, materialize_lookup
from landtally.operators.means import average_by_key
from landtally.schema import RUN_FACT_KEY, SERIES_KEY, SUBMISSION_KEY, exclude_columns
from landtally.vocabulary import DECADES


def find_series_spikes(facts: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return years whose absolute value is over ``factor`` times above or below both neighbours'.

    Duplicates are averaged first, so each window partition has one row per year.
    """
    series_window = Window.partitionBy(*exclude_columns(RUN_FACT_KEY, "year")).orderBy(
        "year"
    )
    abs_value = F.abs("value")
    abs_neighbours = (F.abs("previous_value"), F.abs("next_value"))
    is_spike = abs_value > factor * greatest(*abs_neighbours)
    is_dip = abs_value < least(*abs_neighbours) / factor
    return (
        average_by_key(facts.where(isnotnull("year")), RUN_FACT_KEY)
        .select(
            "*",
            lag("value").over(series_window).alias("previous_value"),
            lead("value").over(series_window).alias("next_value"),
        )
        .where(
            isnotnull("previous_value") & isnotnull("next_value") & (is_spike | is_dip)
        )
        .withColumn("kind", when(is_spike, "spike").otherwise("dip"))
    )


def find_missing_years(reports: DataFrame, years: Sequence[int] = DECADES) -> DataFrame:
    """Return the years missing from a series but present in another series of its submission.

    ``gap_kind`` indicates whether the year falls ``before``, ``inside`` or ``after`` the series.
    """
    year = col("year")
    valid_df = reports.where(is_finite() & year.isin(*years))
    present_years = array_compact(array(*(F.max(when(year == y, year)) for y in years)))
    series_years_df = valid_df.groupBy(*SERIES_KEY).agg(present_years.alias("present"))
    expected_years_df = valid_df.groupBy(*SUBMISSION_KEY).agg(
        present_years.alias("expected")
    )
    gap_kind = (
        when(year < array_min("present"), "before")
        .when(year > array_max("present"), "after")
        .otherwise("inside")
    )
    return (
        null_safe_join(
            series_years_df, materialize_lookup(expected_years_df), SUBMISSION_KEY
        )
        .withColumn("year", explode(array_except("expected", "present")))
        .select(*SERIES_KEY, "year", gap_kind.alias("gap_kind"))
    )
