"""Accounting identity checks that reconcile derived variables with their components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    try_divide,
    when,
)

from landtally.operators.means import pivot_indicators
from landtally.quality.balances import TOLERANCE
from landtally.schema import RUN_FACT_KEY, exclude_columns

# The variables used in the identities, grouped by their expected unit.
_TERMS_BY_UNIT = {
    "1000 t": "Prod NETT EXPO IMPO CONS food WAST Feed OTHU",
    "t/ha": "YILD",
    "1000 ha": "Area ARRF ARIR",
    "Mt CO2eq/yr": "EMIS ECO2 ECH4 EN2O",
}

# The left- and right-hand side of each identity. Net trade is rearranged to be added to imports,
# because a relative error cannot be measured against a difference that may be zero.
IDENTITIES = {
    "production": ("Prod", "YILD * Area"),
    "harvested_area": ("Area", "ARRF + ARIR"),
    "net_trade": ("EXPO", "NETT + IMPO"),
    "consumption": ("CONS", "food + WAST + Feed + OTHU"),
    "emissions": ("EMIS", "ECO2 + ECH4 + EN2O"),
}


def accounting_identity_check(
    facts: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count the rows with all terms present, and the violations among them, per run and identity.

    ``gap`` is the absolute difference between the two sides divided by the larger of their
    absolute values.
    """
    terms = {
        name: (name, unit)
        for unit, names in _TERMS_BY_UNIT.items()
        for name in names.split()
    }
    relative_diffs = [
        _relative_difference(*map(expr, sides)).alias(name)
        for name, sides in IDENTITIES.items()
    ]
    return (
        pivot_indicators(
            facts, exclude_columns(RUN_FACT_KEY, "var_id", "var_unit"), terms
        )
        .select("allrun", *relative_diffs)
        .unpivot("allrun", list(IDENTITIES), "identity", "gap")
        .where(isnotnull("gap"))
        .groupBy("allrun", "identity")
        .agg(
            count("*").alias("checked"),
            count_if(col("gap") > tolerance).alias("violated"),
            F.max("gap").alias("largest_gap"),
        )
    )


def _relative_difference(left: Column, right: Column) -> Column:
    relative_diff = try_divide(F.abs(left - right), greatest(F.abs(left), F.abs(right)))
    return when(left == right, 0.0).otherwise(relative_diff)
