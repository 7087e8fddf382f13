"""Aggregate facts by region group or item group, and compute per capita values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from landtally.functions.numbers import strict_sum
from landtally.operators.filters import filter_matching
from landtally.operators.hierarchy import find_leaf_ancestors
from landtally.operators.joins import null_safe_join, materialize_lookup
from landtally.operators.means import (
    average_by_key,
    pivot_headline_indicators,
    pivot_indicators,
)
from landtally.operators.partitioning import repartition_by_keys
from landtally.operators.recoding import Lookup, recode_or_keep
from landtally.operators.totals import sum_by
from landtally.schema import RUN_FACT_KEY, exclude_columns

# Units that can be summed across regions and across items, respectively.
ADDITIVE_OVER_REGIONS = (
    "1000 t",
    "1000 t dm",
    "1000 ha",
    "Mt CO2eq/yr",
    "km3",
    "Mln pers",
    "Bn USD 2005",
)
ADDITIVE_OVER_ITEMS = ("1000 t", "1000 ha")

PER_CAPITA_VARIABLES = ("food", "CONS", "GDPT", "WATR", "EMIS")


def regroup_regions(facts: DataFrame, region_groups: Lookup) -> DataFrame:
    """Sum additive facts per run and region group. Unmapped regions keep their code."""
    additive_facts = filter_matching(facts, var_unit=ADDITIVE_OVER_REGIONS)
    return (
        recode_or_keep(additive_facts, "anyregion", region_groups)
        .groupBy(*RUN_FACT_KEY)
        .agg(strict_sum().alias("value"), count("*").alias("source_rows"))
    )


def compute_weighted_group_yields(facts: DataFrame, region_groups: Lookup) -> DataFrame:
    """Compute area-weighted mean crop yields per run and region group."""
    keys = exclude_columns(RUN_FACT_KEY, "var_id", "var_unit")
    indicators = {"yield": ("YILD", "t/ha"), "area": ("Area", "1000 ha")}
    area = col("area")
    regional_yields = pivot_indicators(facts, keys, indicators).where(
        isnotnull("yield") & (area > 0)
    )
    return (
        recode_or_keep(regional_yields, "anyregion", region_groups)
        .groupBy(*keys)
        .agg(
            count("*").alias("regions"),
            F.sum(area).alias("area"),
            (F.sum(col("yield") * area) / F.sum(area)).alias("mean_yield"),
        )
        .withColumnRenamed("anyregion", "region_group")
    )


def item_tree_rollup(facts: DataFrame, item_tree: DataFrame) -> DataFrame:
    """Roll up the masses and areas of leaf items to each of their ancestors, per run.

    Subtotals in the input are ignored. Leaves that can share an ancestor are co-partitioned before
    the fan-out join, so shuffle size is independent of tree depth. Larger inputs increase the
    number of tasks rather than their size.
    """
    ancestors = materialize_lookup(find_leaf_ancestors(item_tree)).toDF(
        "item_ag", "item_group"
    )
    additive_facts = filter_matching(facts, var_unit=ADDITIVE_OVER_ITEMS)
    leaf_facts = additive_facts.join(ancestors, "item_ag", "left_semi")
    leaf_totals = sum_by(repartition_by_keys(leaf_facts, RUN_FACT_KEY), RUN_FACT_KEY)
    partition_keys = exclude_columns(RUN_FACT_KEY, "item_ag")
    return (
        repartition_by_keys(leaf_totals.repartition(*partition_keys), partition_keys)
        .join(ancestors, "item_ag")
        .groupBy(*("item_group" if key == "item_ag" else key for key in RUN_FACT_KEY))
        .agg(strict_sum().alias("value"), count("*").alias("leaves"))
    )


def per_capita_series(facts: DataFrame) -> DataFrame:
    """Compute food, consumption, income, water use and emissions per million people, by run."""
    join_keys = exclude_columns(RUN_FACT_KEY, "var_id", "var_unit", "item_ag")
    amounts = average_by_key(
        filter_matching(facts, var_id=PER_CAPITA_VARIABLES), RUN_FACT_KEY
    )
    joined = null_safe_join(
        amounts,
        pivot_headline_indicators(facts, join_keys, ["population"]),
        join_keys,
        "left",
    )
    population = col("population")
    return joined.withColumn(
        "per_million_people", when(population > 0, col("value") / population)
    )
