"""Grouped sums. Map-side partial aggregation keeps duplicate keys from adding shuffle volume."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landtally.functions.numbers import strict_sum
from landtally.operators.recoding import recode_or_drop
from landtally.schema import FACT_KEY, exclude_columns
from landtally.vocabulary import MASS_UNIT


def sum_by(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Sum ``value`` by ``keys`` (default: all other columns). Any null value makes the sum null."""
    keys = exclude_columns(df.columns, "value") if keys is None else keys
    return df.groupBy(*keys).agg(strict_sum().alias("value"))


def combine_variables(
    facts: DataFrame, totals: Mapping[str, Sequence[str]], unit: str = MASS_UNIT
) -> DataFrame:
    """Sum variables of one unit across runs. ``totals`` maps each new variable to its members.

    Missing members are ignored. If all members are missing, no row is produced.
    """
    member_to_total = {
        member: total for total, members in totals.items() for member in members
    }
    if len(member_to_total) < sum(map(len, totals.values())):
        raise ValueError("A variable can be a member of one total only")
    members = recode_or_drop(facts, "var_id", member_to_total).where(
        col("var_unit") == unit
    )
    return sum_by(members, FACT_KEY)
