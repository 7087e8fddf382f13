"""Recode a column through a lookup. The three variants differ in how they handle unmapped codes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from landtally.functions.labels import case_recode
from landtally.operators.filters import filter_by_codes
from landtally.operators.joins import broadcast_if_small

# Maps old codes to new codes: a dict, or a two-column DataFrame whose first column is unique.
Lookup = Mapping[str, str] | DataFrame


def _with_new_code(rows: DataFrame, column: str, lookup: Lookup, how: str) -> DataFrame:
    if isinstance(lookup, DataFrame):
        lookup_df = broadcast_if_small(lookup).toDF("_old_code", "_new_code")
        return rows.join(lookup_df, col(column) == col("_old_code"), how).drop(
            "_old_code"
        )
    if how == "inner":
        rows = filter_by_codes(rows, column, lookup.keys())
    return rows.withColumn("_new_code", case_recode(col(column), lookup))


def recode_or_drop(rows: DataFrame, column: str, lookup: Lookup) -> DataFrame:
    """Recode ``column``, dropping rows with unmapped codes."""
    mapped = _with_new_code(rows, column, lookup, "inner")
    return mapped.withColumn(column, col("_new_code")).drop("_new_code")


def recode_or_null(rows: DataFrame, column: str, lookup: Lookup) -> DataFrame:
    """Recode ``column``, setting unmapped codes to null."""
    mapped = _with_new_code(rows, column, lookup, "left")
    return mapped.withColumn(column, col("_new_code")).drop("_new_code")


def recode_or_keep(rows: DataFrame, column: str, lookup: Lookup) -> DataFrame:
    """Recode ``column``, leaving unmapped codes unchanged."""
    mapped = _with_new_code(rows, column, lookup, "left")
    return mapped.withColumn(column, coalesce("_new_code", column)).drop("_new_code")
