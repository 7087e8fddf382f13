"""Find the Pareto frontier of runs over emissions, carbon price and forest area.

Pairwise comparison is quadratic in the number of runs, so this uses divide and conquer. The runs
in each group are ranked by carbon price and recursively bisected. Any two runs then fall in
opposite halves of exactly one block, with the cheaper run in the first half. With each block sorted
by descending forest area, a running minimum over its first half gives every run in the second half
the best run with no higher price and no less forest. This needs one row per run and bisection level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from landtally.functions.labels import is_indicator
from landtally.functions.numbers import is_finite
from landtally.operators.filters import filter_matching
from landtally.operators.running import WINDOW_ROWS, Grouping
from landtally.storage.workspace import checkpoint
from landtally.vocabulary import HEADLINE_INDICATORS, LAND_SOURCE_VARIABLE, TOTAL_ITEM

_COMPARISON_KEY = ("allscen1", "anyregion", "year")

# Per objective: variable, unit, item, and the aggregate that picks the worst of duplicate facts.
_OBJECTIVES = {
    "emissions": (*HEADLINE_INDICATORS["emissions"], TOTAL_ITEM, F.max),
    "carbon_price": (*HEADLINE_INDICATORS["carbon_price"], TOTAL_ITEM, F.max),
    "forest_area": (LAND_SOURCE_VARIABLE, "1000 ha", "3.Forest", F.min),
}


def flag_pareto_efficient_runs(
    facts: DataFrame, window_rows: int = WINDOW_ROWS
) -> DataFrame:
    """Flag Pareto-efficient runs per pathway, region and year, dropping runs missing an objective.

    A run dominates another if its emissions and carbon price are no higher, its forest area is no
    lower, and at least one of them differs. For a dominated run, ``better_run`` is the efficient
    run with the lowest emissions that dominates it, with ties broken by name. Groups with more than
    ``window_rows`` runs are split across several tasks.
    """
    candidates = checkpoint(_aggregate_worst_objectives(facts))
    max_group_size = (
        candidates.groupBy(*_COMPARISON_KEY).count().agg(F.max("count")).first()[0] or 1
    )
    num_levels = max((max_group_size - 1).bit_length(), 1)

    def build_grouping(df: DataFrame, keys: Sequence[str]) -> Grouping:
        has_large_groups = max_group_size > window_rows
        return (
            Grouping.measured(df, keys, window_rows)
            if has_large_groups
            else Grouping(keys)
        )

    # This ordering ranks each run after every run that dominates it.
    price_order = ["carbon_price", desc("forest_area"), "emissions", "allrun"]
    run_grouping = build_grouping(candidates, _COMPARISON_KEY)
    ranked = run_grouping.with_preceding(
        candidates, "rank", "sum", lit(1), price_order
    ).fillna(0, "rank")
    block_grouping = build_grouping(
        _explode_bisection_levels(ranked, num_levels),
        [*_COMPARISON_KEY, "level", "block"],
    )

    def with_preceding_min(runs: DataFrame, value: Column) -> DataFrame:
        """Add ``rival``: the minimum ``value`` over preceding runs with at least as much forest."""
        is_later = col("is_later")
        forest_order = [desc("forest_area"), "rank"]
        first_half_value = when(~is_later, value)
        block_minima = block_grouping.with_preceding(
            _explode_bisection_levels(runs, num_levels),
            "rival",
            "min",
            first_half_value,
            forest_order,
        )
        overall_min = F.min(when(is_later, col("rival")))
        return block_minima.groupBy(*runs.columns).agg(overall_min.alias("rival"))

    objectives = struct(
        "emissions", "carbon_price", (-col("forest_area")).alias("cleared")
    )
    is_efficient = isnull("rival") | (col("rival") >= objectives)
    flagged = (
        with_preceding_min(ranked, objectives)
        .withColumn("efficient", is_efficient)
        .drop("rival")
    )
    with_dominator = with_preceding_min(
        flagged, when(col("efficient"), struct("emissions", "allrun"))
    )
    better_run = when(~col("efficient"), col("rival.allrun")).alias("better_run")
    return with_dominator.select(*candidates.columns, "efficient", better_run)


def _aggregate_worst_objectives(facts: DataFrame) -> DataFrame:
    variables, _, items, _ = zip(*_OBJECTIVES.values())
    worst_values = [
        agg_func(
            when(is_indicator(variable, unit) & (col("item_ag") == item), col("value"))
        )
        for variable, unit, item, agg_func in _OBJECTIVES.values()
    ]
    objective_facts = filter_matching(facts, var_id=variables, item_ag=items).where(
        is_finite()
    )
    return (
        objective_facts.groupBy(*_COMPARISON_KEY, "allrun")
        .agg(*worst_values)
        .toDF(*_COMPARISON_KEY, "allrun", *_OBJECTIVES)
        .dropna()
    )


def _explode_bisection_levels(ranked: DataFrame, num_levels: int) -> DataFrame:
    """Explode each run into one row per ``level``, with its ``block`` and a second-half flag."""
    return ranked.withColumn("level", explode(lit([*range(num_levels)]))).withColumns(
        {
            "block": expr("rank >> (level + 1)"),
            "is_later": bit_get("rank", "level") == 1,
        }
    )
