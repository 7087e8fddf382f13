"""Estimate area transitions between land classes from their net changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from landtally.operators.filters import filter_matching
from landtally.operators.means import pivot_codes
from landtally.schema import SCENARIO_PARTS
from landtally.vocabulary import (
    CROPLAND_ITEMS,
    LAND_SOURCE_VARIABLE,
    NONCROP_LAND_ITEMS,
    TOTAL_LAND_CLASS,
)

_RUN_REGION_KEY = ("allrun", "var_unit", "anyregion", *SCENARIO_PARTS)
_LAND_CLASSES = sorted({*CROPLAND_ITEMS, *NONCROP_LAND_ITEMS} - {TOTAL_LAND_CLASS})


def compute_land_transitions(facts: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Estimate the ``area`` moving from shrinking to growing classes per run, region and period.

    A period spans two consecutive years among those with all eight classes. Changes within
    ``tolerance`` times a class's area are ignored as rounding error. Each loss is allocated in
    proportion to the gains and normalized by the larger of total loss and total gain, so a class's
    outflow never exceeds its loss, nor its inflow its gain, even when total land area changes.
    """
    land = filter_matching(facts, var_id=LAND_SOURCE_VARIABLE).where(isnotnull("year"))
    class_columns = {f"class_{index}": item for index, item in enumerate(_LAND_CLASSES)}
    yearly_areas = pivot_codes(
        land, [*_RUN_REGION_KEY, "year"], "item_ag", class_columns
    )
    next_row = lead(struct("year", *class_columns)).over(
        Window.partitionBy(*_RUN_REGION_KEY).orderBy("year")
    )

    def compute_change(column: str) -> Column:
        before = col(column)
        after = col(f"next.{column}")
        exceeds_tolerance = F.abs(after - before) > tolerance * greatest(
            F.abs(before), F.abs(after)
        )
        delta = when(exceeds_tolerance, after - before).otherwise(0.0)
        return struct(lit(class_columns[column]).alias("item"), delta.alias("rise"))

    def sum_changes(column: str) -> Column:
        return F.abs(aggregate(f"{column}.rise", lit(0.0), lambda acc, x: acc + x))

    periods = (
        yearly_areas.dropna(subset=list(class_columns))
        .withColumn("next", next_row)
        .withColumn("changes", array(*map(compute_change, class_columns)))
        .withColumn("losses", F.filter("changes", lambda x: x["rise"] < 0))
        .withColumn("gains", F.filter("changes", lambda x: x["rise"] > 0))
        .withColumn("turnover", greatest(sum_changes("losses"), sum_changes("gains")))
    )
    pairs = periods.withColumn("loss", explode("losses")).withColumn(
        "gain", explode("gains")
    )
    return pairs.select(
        *_RUN_REGION_KEY,
        col("year").alias("from_year"),
        col("next.year").alias("to_year"),
        col("loss.item").alias("from_class"),
        col("gain.item").alias("to_class"),
        (-col("loss.rise") * (col("gain.rise") / col("turnover"))).alias("area"),
    )
