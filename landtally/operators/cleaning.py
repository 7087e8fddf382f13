"""Cleaning transformations for raw fact data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landtally.functions.labels import (
    ASCII_SPACE,
    replace_exact,
    replace_substring,
    trim,
)
from landtally.functions.numbers import to_year
from landtally.schema import DIMENSIONS
from landtally.vocabulary import WORLD, WORLD_LABEL


def trim_labels(
    df: DataFrame,
    padding: str = ASCII_SPACE,
    columns: Sequence[str] = ("allrun", *DIMENSIONS),
) -> DataFrame:
    """Strip ``padding`` from both ends of the label columns."""
    return df.withColumns({name: trim(name, padding) for name in columns})


def clean_facts(raw_df: DataFrame, padding: str = ASCII_SPACE) -> DataFrame:
    """Trim the labels, map the region ``World`` to ``WLD`` and parse the year as an integer.

    No rows are added or removed, and columns other than the nine labels pass through unchanged.
    """
    # Use a single projection so that Spark cleans a label only for the rows that need it.
    cleaned_columns = {name: trim(name, padding) for name in ("allrun", *DIMENSIONS)}
    cleaned_columns["anyregion"] = replace_exact(
        cleaned_columns["anyregion"], WORLD_LABEL, WORLD
    )
    cleaned_columns["scenyear"] = to_year(col("scenyear"), padding)
    return raw_df.withColumns(cleaned_columns).withColumnRenamed("scenyear", "year")


def clean_legacy_facts(raw_df: DataFrame) -> DataFrame:
    """Apply legacy cleaning: no trim, substring replacement of ``World``, year kept as a string."""
    region = replace_substring(col("anyregion"), WORLD_LABEL, WORLD)
    return raw_df.withColumn("anyregion", region).withColumnRenamed("scenyear", "year")
