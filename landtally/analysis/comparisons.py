"""Compare results across scenarios.

The number of scenarios grows with the data, so they are matched to the baseline with a join rather
than a window: Spark can split a skewed join partition, but not a window partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, try_divide

from landtally.operators.joins import null_safe_join, materialize_lookup
from landtally.operators.means import average_by_key, average_report_values
from landtally.operators.percentiles import exact_percentiles
from landtally.schema import (
    FACT_KEY,
    REPORT_KEY,
    SCENARIO_PARTS,
    SERIES_KEY,
    exclude_columns,
)
from landtally.vocabulary import BASELINE_SCENARIO, WORLD

BASELINE_NAME = "-".join(BASELINE_SCENARIO)
# Relative tolerance: differences up to this fraction of the baseline are numerical noise.
NO_EFFECT_THRESHOLD = 1e-6

_RESULT_KEY = exclude_columns(FACT_KEY, *SCENARIO_PARTS)
_SPREAD_PERCENTILES = {
    "min_value": 0.0,
    "p05": 0.05,
    "p50": 0.5,
    "p95": 0.95,
    "max_value": 1.0,
}


def scenario_vs_baseline(
    facts: DataFrame, baseline: Sequence[str] = BASELINE_SCENARIO
) -> DataFrame:
    """Average each non-baseline result over its runs and add the baseline value and ratio."""
    is_baseline = lit(True)
    for column, label in zip(SCENARIO_PARTS, baseline, strict=True):
        is_baseline &= col(column).eqNullSafe(label)
    scenario_means = average_by_key(facts.where(~is_baseline), FACT_KEY)
    baseline_means = average_by_key(facts.where(is_baseline), _RESULT_KEY).toDF(
        *_RESULT_KEY, "base_value"
    )
    joined = null_safe_join(
        scenario_means, materialize_lookup(baseline_means), _RESULT_KEY, "left"
    )
    return joined.withColumn("ratio", try_divide("value", "base_value"))


def join_baseline(reports: DataFrame, baseline: str = BASELINE_NAME) -> DataFrame:
    """Inner-join non-baseline results to the same model's baseline, adding ``base_value``."""
    means = average_report_values(reports)
    is_baseline = col("scenario").eqNullSafe(baseline)
    baseline_means = (
        means.where(is_baseline)
        .drop("scenario")
        .withColumnRenamed("value", "base_value")
    )
    return null_safe_join(
        means.where(~is_baseline),
        materialize_lookup(baseline_means),
        exclude_columns(REPORT_KEY, "scenario"),
    )


def largest_scenario_effects(
    reports: DataFrame, year: int = 2050, baseline: str = BASELINE_NAME, top_n: int = 5
) -> DataFrame:
    """Return the top regions and items by absolute difference from the baseline.

    Rows are ranked per submission, variable and unit. Filtering on ``place`` lets Spark keep only
    each task's top rows before the shuffle.
    """
    regional = reports.where((col("year") == year) & ~col("region").eqNullSafe(WORLD))
    partition_keys = exclude_columns(SERIES_KEY, "region", "item")
    effect = F.abs(col("value") - col("base_value"))
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        effect.desc(), "region", "item"
    )
    return (
        join_baseline(regional, baseline)
        .where(effect > NO_EFFECT_THRESHOLD * F.abs("base_value"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(*partition_keys, "place", "region", "item", "value", "base_value")
    )


def ensemble_spread(facts: DataFrame) -> DataFrame:
    """Compute the range and exact percentiles of each result, weighting scenarios equally."""
    scenario_means = average_by_key(facts, FACT_KEY)
    return exact_percentiles(
        scenario_means, _RESULT_KEY, "value", _SPREAD_PERCENTILES, count_as="scenarios"
    )
