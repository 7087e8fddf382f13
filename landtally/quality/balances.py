"""Balance checks that valid model output should pass, evaluated within each run.

All checks use finite values only and average facts that have identical labels.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, lit, when

from landtally import vocabulary as codes
from landtally.operators.filters import filter_matching
from landtally.operators.means import average_by_key, pivot_codes, pivot_indicators
from landtally.operators.percentiles import exact_percentiles
from landtally.schema import RUN_FACT_KEY, exclude_columns

TOLERANCE = 0.001

# Additive units, for which the world value is the sum of the regional values.
_WORLD_SUM_UNITS = ("1000 t", "1000 ha", "Mt CO2eq/yr", "Mln pers")

# The (variable, unit) pair for each gas, as a mass and as CO2 equivalents.
_GASES = ("CH4", "N2O")
_GAS_INDICATORS = {
    "CH4": ("CH4", "Mt CH4/yr"),
    "CH4_eq": ("ECH4", "Mt CO2eq/yr"),
    "N2O": ("N2O", "Mt N2O/yr"),
    "N2O_eq": ("EN2O", "Mt CO2eq/yr"),
}


def world_total_check(facts: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Reconcile each world value with the sum of all regions, and sum the reported regions."""
    region, value = col("anyregion"), col("value")
    additive_df = filter_matching(facts, var_unit=_WORLD_SUM_UNITS).where(
        region.isNotNull()
    )
    regional_value = when(region != codes.WORLD, value)
    reported_value = when(
        region.isin(codes.WORLD, *codes.EXCLUDED_REGIONS), 0.0
    ).otherwise(value)
    abs_diff = F.abs(col("world_value") - col("regions_sum"))
    keys = exclude_columns(RUN_FACT_KEY, "anyregion")
    return (
        average_by_key(additive_df, RUN_FACT_KEY, together=keys)
        .groupBy(*keys)
        .agg(
            F.max(when(region == codes.WORLD, value)).alias("world_value"),
            count(regional_value).alias("regions"),
            F.sum(regional_value).alias("regions_sum"),
            F.sum(reported_value).alias("reported_sum"),
            F.sum(F.abs(regional_value)).alias("scale"),
        )
        .where(isnotnull("world_value") & (col("regions") > 0))
        .withColumn("closes", abs_diff <= tolerance * col("scale"))
        .drop("scale")
    )


def land_balance_check(facts: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Reconcile total land with the sum of the eight land classes used in the report."""
    land_items = exclude_columns(
        [*codes.CROPLAND_ITEMS, *codes.NONCROP_LAND_ITEMS], codes.TOTAL_LAND_CLASS
    )
    class_columns = {f"class_{index}": item for index, item in enumerate(land_items)}
    keys = exclude_columns(RUN_FACT_KEY, "var_id", "item_ag")
    areas_df = pivot_codes(
        filter_matching(facts, var_id=codes.LAND_SOURCE_VARIABLE),
        keys,
        "item_ag",
        {"total_area": codes.TOTAL_LAND_CLASS, **class_columns},
    )
    total_area = col("total_area")
    status = (
        when(col("classes") < len(class_columns), "incomplete")
        .when(
            F.abs(total_area - col("class_area")) <= tolerance * F.abs(total_area),
            "balanced",
        )
        .otherwise("unbalanced")
    )
    return (
        areas_df.where(total_area.isNotNull())
        .select(
            *keys,
            "total_area",
            reduce(add, (isnotnull(name).cast("long") for name in class_columns)).alias(
                "classes"
            ),
            reduce(add, map(_null_to_zero, class_columns)).alias("class_area"),
        )
        .withColumn("status", status)
    )


def market_balance_check(facts: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return markets where production plus imports differs from consumption plus exports."""
    keys = exclude_columns(RUN_FACT_KEY, "var_id", "var_unit")
    flows_df = pivot_codes(
        filter_matching(facts, var_unit=codes.MASS_UNIT),
        keys,
        "var_id",
        {
            "production": "Prod",
            "imports": "IMPO",
            "consumption": "CONS",
            "exports": "EXPO",
        },
    )
    supply, demand = col("supply"), col("demand")
    return flows_df.select(
        *keys,
        (col("production") + _null_to_zero("imports")).alias("supply"),
        (col("consumption") + _null_to_zero("exports")).alias("demand"),
    ).where(F.abs(supply - demand) > tolerance * greatest(F.abs(supply), F.abs(demand)))


def emission_scale_check(facts: DataFrame) -> DataFrame:
    """Infer the mass unit per run and gas from the median ratio of CO2 equivalents to mass.

    Both gases have a global warming potential far above 1, so a ratio below 1 means the masses
    are actually in kt.
    """

    def co2eq_factor(gas: str) -> Column:
        mass, co2eq = col(gas), col(f"{gas}_eq")
        return when((mass > 0) & (co2eq > 0), co2eq / mass).alias(gas)

    factors_df = (
        pivot_indicators(
            facts, exclude_columns(RUN_FACT_KEY, "var_id", "var_unit"), _GAS_INDICATORS
        )
        .select("allrun", *map(co2eq_factor, _GASES))
        .unpivot("allrun", _GASES, "gas", "factor")
    )
    medians_df = exact_percentiles(
        factors_df,
        ["allrun", "gas"],
        "factor",
        {"median_factor": 0.5},
        count_as="pairs",
    )
    mass_unit = when(col("median_factor") >= 1, "Mt").otherwise("kt")
    return medians_df.withColumn("mass_unit", mass_unit)


def _null_to_zero(column: str) -> Column:
    return coalesce(column, lit(0.0))
