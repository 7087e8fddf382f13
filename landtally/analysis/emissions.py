"""Cumulative emissions, driver decomposition and consumption-based accounting.

Duplicates are averaged before windowing, so each window partition has one row per year or region.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    first,
    isnotnull,
    lag,
    least,
    lit,
    log,
    nvl2,
    when,
)

from landtally.analysis.series import BASE_YEAR
from landtally.functions.labels import is_indicator
from landtally.operators.means import (
    average_by_key,
    pivot_headline_indicators,
    pivot_indicators,
)
from landtally.schema import RUN_FACT_KEY, SCENARIO_PARTS, exclude_columns
from landtally.vocabulary import HEADLINE_INDICATORS, WORLD

_FLOW_INDICATORS = {
    "made": ("Prod", "1000 t"),
    "bought": ("IMPO", "1000 t"),
    "sold": ("EXPO", "1000 t"),
}


def cumulative_emissions(facts: DataFrame, first_year: int = BASE_YEAR) -> DataFrame:
    """Integrate emissions from ``first_year`` using the trapezoidal rule, per run and series."""
    keys = exclude_columns(RUN_FACT_KEY, "var_id", "var_unit")
    year_window = Window.partitionBy(*exclude_columns(keys, "year")).orderBy("year")
    cumulative_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    year, value = col("year"), col("value")
    emissions = facts.where(
        is_indicator(*HEADLINE_INDICATORS["emissions"]) & (year >= first_year)
    )
    period_emissions = (
        (value + lag(value).over(year_window))
        / 2
        * (year - lag(year).over(year_window))
    )
    return (
        average_by_key(emissions, keys)
        .withColumn("emitted", coalesce(period_emissions, lit(0.0)))
        .select(
            *keys,
            "value",
            first(year).over(cumulative_window).alias("since_year"),
            F.sum("emitted").over(cumulative_window).alias("cumulative"),
        )
    )


def decompose_emissions(facts: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Decompose each region's change in emissions since ``base_year`` into three drivers.

    Emissions are the product of population, GDP per capita and emissions per unit of GDP. The
    logarithmic mean Divisia index (LMDI; Ang, 2005) attributes the change to these drivers with
    no residual. It requires positive values in both years.
    """
    series_keys = ["allrun", "anyregion", *SCENARIO_PARTS]
    indicators = ["population", "gdp", "emissions"]
    year = col("year")
    series_window = Window.partitionBy(*series_keys)
    base_values = {
        f"base_{x}": F.max(when(year == base_year, col(x))).over(series_window)
        for x in indicators
    }
    log_pop_ratio, log_gdp_ratio, log_emissions_ratio = (
        log(col(name) / col(f"base_{name}")) for name in indicators
    )
    relative_log_mean = when(log_emissions_ratio == 0, 1.0).otherwise(
        expm1(log_emissions_ratio) / log_emissions_ratio
    )
    log_mean = col("base_emissions") * relative_log_mean
    return (
        pivot_headline_indicators(
            facts.where(year >= base_year), [*series_keys, "year"], indicators
        )
        .where(least(*indicators) > 0)
        .withColumns(base_values)
        .where((year > base_year) & isnotnull("base_emissions"))
        .select(
            *series_keys,
            "year",
            (col("emissions") - col("base_emissions")).alias("change"),
            (log_mean * log_pop_ratio).alias("from_population"),
            (log_mean * (log_gdp_ratio - log_pop_ratio)).alias("from_affluence"),
            (log_mean * (log_emissions_ratio - log_gdp_ratio)).alias("from_intensity"),
        )
    )


def consumption_emissions(facts: DataFrame) -> DataFrame:
    """Reallocate each commodity's emissions from producing regions to consuming regions.

    Each region contributes emissions to a global pool in proportion to its export share of
    production, capped at 100%. The pool is allocated to importers by their share of total imports.
    Nothing is reallocated in a market without imports, so every market's total is conserved.
    Non-positive flows are treated as missing.
    """
    keys = exclude_columns(RUN_FACT_KEY, "var_id", "var_unit")
    market_window = Window.partitionBy(*exclude_columns(keys, "anyregion"))
    indicators = {"emitted": HEADLINE_INDICATORS["emissions"], **_FLOW_INDICATORS}
    zero = lit(0.0)
    produced = col("produced")
    exported = col("exported")
    export_share = least(coalesce(col("sold") / col("made"), zero), lit(1.0))
    import_share = coalesce(col("bought") / col("traded"), zero)
    return (
        pivot_indicators(facts.where(col("anyregion") != WORLD), keys, indicators)
        .withColumns(
            {flow: when(col(flow) > 0, col(flow)) for flow in _FLOW_INDICATORS}
        )
        .dropna("all", subset=list(indicators))
        .withColumn("emitters", count("emitted").over(market_window))
        .withColumn("traded", F.sum("bought").over(market_window))
        .where(col("emitters") > 0)
        .withColumn("produced", coalesce("emitted", zero))
        .withColumn("exported", nvl2("traded", produced * export_share, zero))
        .withColumn("imported", F.sum(exported).over(market_window) * import_share)
        .withColumn("consumed", produced - exported + col("imported"))
        .select(*keys, "produced", "exported", "imported", "consumed")
    )
