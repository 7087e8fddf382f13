"""Helpers for unioning DataFrames and setting constant columns."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def assign_constants(df: DataFrame, **values: object) -> DataFrame:
    """Add or overwrite columns with literals."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def union_by_name(*dfs: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. With ``fill_missing``, missing columns are null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
