"""Averages of finite values, in long or wide format.

Analyses start here because model output and reports may contain duplicate keys. Pivoting with
conditional aggregation takes one scan and one shuffle, whereas joins would take one of each per
measure.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from landtally.functions.labels import is_indicator
from landtally.functions.numbers import is_finite, steady_mean
from landtally.operators.filters import filter_matching, filter_by_codes
from landtally.operators.partitioning import repartition_by_keys
from landtally.schema import REPORT_KEY
from landtally.vocabulary import HEADLINE_INDICATORS, TOTAL_ITEM

HEADLINE_NAMES = tuple(HEADLINE_INDICATORS)


def average_by_key(
    df: DataFrame, keys: Sequence[str], together: Sequence[str] | None = None
) -> DataFrame:
    """Return the mean finite value per key, omitting keys with no finite values.

    The partition count scales with the input to keep task size stable. If the result is next
    grouped by a subset of ``keys``, pass that subset as ``together`` to avoid another shuffle.
    """
    finite_df = repartition_by_keys(
        df.where(is_finite()).select(*keys, "value"), together or keys
    )
    return finite_df.groupBy(*keys).agg(steady_mean().alias("value"))


def average_report_values(report: DataFrame) -> DataFrame:
    """Aggregate a report to the mean finite value per series and year."""
    return average_by_key(report.where(isnotnull("year")), REPORT_KEY)


def side_by_side(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Pivot to one column per measure: the per-key mean of rows matching its condition, or null."""
    value = col("value")
    means = [
        steady_mean(when(cond, value)).alias(name) for name, cond in measures.items()
    ]
    return df.where(is_finite()).groupBy(*keys).agg(*means)


def pivot_codes(
    df: DataFrame, keys: Sequence[str], column: str, codes: Mapping[str, str]
) -> DataFrame:
    """Pivot ``column`` to per-key means. ``codes`` maps output column names to codes."""
    measures = {name: col(column) == code for name, code in codes.items()}
    return side_by_side(filter_by_codes(df, column, codes.values()), keys, measures)


def pivot_indicators(
    facts: DataFrame, keys: Sequence[str], indicators: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot indicators to per-key means. ``indicators`` maps column names to (variable, unit)."""
    variables = sorted({variable for variable, _ in indicators.values()})
    measures = {
        name: is_indicator(*indicator) for name, indicator in indicators.items()
    }
    return side_by_side(filter_matching(facts, var_id=variables), keys, measures)


def pivot_headline_indicators(
    facts: DataFrame, keys: Sequence[str], names: Sequence[str] = HEADLINE_NAMES
) -> DataFrame:
    """Pivot the named headline indicators, dropping keys that are missing any of them."""
    indicators = {name: HEADLINE_INDICATORS[name] for name in names}
    totals = filter_matching(facts, item_ag=TOTAL_ITEM)
    return pivot_indicators(totals, keys, indicators).dropna(subset=list(names))
