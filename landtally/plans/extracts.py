"""Single-topic report extracts, built directly from cleaned facts with the built-in codes.

They return the same rows as the built-in rules of the same names, but need no settings tables and
no join. The run column is dropped; duplicates, null values and all years are kept.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landtally import vocabulary as codes
from landtally.functions.numbers import rescale
from landtally.operators.recoding import recode_or_drop, recode_or_null
from landtally.operators.totals import combine_variables, sum_by
from landtally.schema import FACT_COLUMNS

_LAND_VARIABLE_MAP = {codes.LAND_SOURCE_VARIABLE: codes.LAND_VARIABLE}


def dry_matter_series(facts: DataFrame) -> DataFrame:
    """Extract yields and market flows in dry matter. Waste is not added to food."""
    return _extract(
        facts, var_id=codes.DRY_MATTER_VARIABLES, var_unit=codes.DRY_MATTER_UNITS
    )


def general_indicators(facts: DataFrame) -> DataFrame:
    """Extract indicators such as population and prices, relabelling units without rescaling."""
    return _extract(facts, var_id=codes.GENERAL_VARIABLES, var_unit=codes.GENERAL_UNITS)


def gas_emissions(facts: DataFrame, divisor: float = codes.GAS_DIVISOR) -> DataFrame:
    """Extract CH4 and N2O masses, divided by ``divisor``. Unmapped units become null."""
    gases = recode_or_null(
        _extract(facts, var_id=codes.GAS_VARIABLES), "var_unit", codes.GAS_UNITS
    )
    return gases.withColumn("value", rescale(col("value"), divisor))


def protein_series(facts: DataFrame) -> DataFrame:
    """Extract per-capita protein supply and intake."""
    variables = codes.PROTEIN_SUPPLY_VARIABLES | codes.PROTEIN_INTAKE_VARIABLES
    return _extract(facts, var_id=variables, var_unit=codes.PROTEIN_UNITS)


def land_noncrop(facts: DataFrame) -> DataFrame:
    """Extract total land and the non-cropland classes, in any unit."""
    return _extract(facts, var_id=_LAND_VARIABLE_MAP, item_ag=codes.NONCROP_LAND_ITEMS)


def land_cropland_total(facts: DataFrame) -> DataFrame:
    """Sum the three cropland classes, which exclude energy plantations."""
    return sum_by(
        _extract(facts, var_id=_LAND_VARIABLE_MAP, item_ag=codes.CROPLAND_ITEMS)
    )


def food_total(facts: DataFrame) -> DataFrame:
    """Sum food use and waste."""
    return combine_variables(facts, dict([codes.MASS_TOTALS["food"]]))


def fertiliser_totals(facts: DataFrame) -> DataFrame:
    """Sum inorganic and organic sources, separately for nitrogen and phosphorus."""
    totals = [codes.MASS_TOTALS["nitrogen"], codes.MASS_TOTALS["phosphorus"]]
    return combine_variables(facts, dict(totals))


def _extract(facts: DataFrame, **lookups: Mapping[str, str]) -> DataFrame:
    df = facts.select(*FACT_COLUMNS)
    for column, lookup in lookups.items():
        df = recode_or_drop(df, column, lookup)
    return df
