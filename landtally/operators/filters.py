"""Row filters on code columns. A null code never matches a code list."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from landtally.functions.labels import Codes, is_listed


def count_distinct_codes(codes: Codes) -> int:
    """Return the number of distinct codes in a collection or DataFrame."""
    return codes.distinct().count() if isinstance(codes, DataFrame) else len(set(codes))


def filter_by_codes(df: DataFrame, column: str, codes: Codes) -> DataFrame:
    """Keep the rows whose ``column`` value is in ``codes``."""
    return df.where(
        col(column).isin(codes if isinstance(codes, DataFrame) else list(codes))
    )


def filter_matching(df: DataFrame, **filters: str | Codes) -> DataFrame:
    """Keep the rows that match every column filter, each a single code or a list of codes."""
    for column, codes in filters.items():
        df = filter_by_codes(df, column, [codes] if isinstance(codes, str) else codes)
    return df


def is_selected_scenario(scenarios: Codes) -> Column:
    """Test whether a row's scenario is in ``scenarios``. An empty list matches all scenarios."""
    return (
        is_listed(col("scenario"), scenarios)
        if count_distinct_codes(scenarios)
        else lit(True)
    )


def filter_scenarios(report: DataFrame, scenarios: Codes) -> DataFrame:
    """Keep the listed scenarios, or all of them if the list is empty."""
    return report.where(is_selected_scenario(scenarios))


def in_years(df: DataFrame, years: Collection[int]) -> Column:
    """Test whether a row's year is in ``years``. String years require an exact string match."""
    is_string = dict(df.dtypes)["year"] == "string"
    return is_listed(col("year"), [str(year) for year in years] if is_string else years)


def is_excluded(**drop_lists: Codes) -> Column:
    """Test whether any of the named columns contains a code from its drop list."""
    excluded = lit(False)
    for column, codes in drop_lists.items():
        excluded |= is_listed(col(column), codes)
    return excluded
