"""Validate submitted reports against historical observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sequence, try_divide

from landtally.functions.numbers import is_finite
from landtally.operators.joins import null_safe_join
from landtally.operators.means import average_report_values
from landtally.operators.percentiles import exact_percentiles
from landtally.sinks.tables import write_table
from landtally.storage.workspace import checkpoint

# Slightly above 0.2, so that a deviation of exactly 20% does not count as a miss.
MISS_TOLERANCE = 0.2000001

_OBSERVATION_KEY = ("region", "item", "variable", "unit", "year")
_SCORE_KEY = ("model", "scenario", "variable", "unit")


def aggregate_observations(history: DataFrame, max_year_offset: int = 2) -> DataFrame:
    """Compute each key's ``observation``: the median of all sources within ``max_year_offset``."""
    year = col("year").cast("long")
    exploded_df = history.where(is_finite()).withColumn(
        "year", explode(sequence(year - max_year_offset, year + max_year_offset))
    )
    medians_df = exact_percentiles(
        exploded_df, _OBSERVATION_KEY, "value", {"observation": 0.5}, "sources"
    )
    return medians_df.drop("sources")


def validate_against_history(
    reports: DataFrame,
    history: DataFrame,
    output_dir: str,
    tolerance: float = MISS_TOLERANCE,
) -> DataFrame:
    """Score each variable of each submission, and write the misses to ``history_misses``.

    ``points`` counts a variable's data points, ``compared`` those with an observation, and
    ``misses`` those that deviate by more than ``tolerance`` relative to it. ``median_ratio``
    measures bias and excludes zero observations. Units are part of the join key and are never
    converted.
    """
    joined_df = checkpoint(
        null_safe_join(
            average_report_values(reports),
            aggregate_observations(history),
            _OBSERVATION_KEY,
            "left",
        )
    )
    value = col("value")
    observation = col("observation")
    is_miss = F.abs(value - observation) > tolerance * F.abs(observation)
    write_table(joined_df.where(is_miss), output_dir, "history_misses")

    scores_df = joined_df.groupBy(*_SCORE_KEY).agg(
        count("*").alias("points"),
        count(observation).alias("compared"),
        count_if(is_miss).alias("misses"),
    )
    ratios_df = joined_df.withColumn("ratio", try_divide(value, observation))
    medians_df = exact_percentiles(
        ratios_df, _SCORE_KEY, "ratio", {"median_ratio": 0.5}, "ratios"
    )
    return null_safe_join(scores_df, medians_df.drop("ratios"), _SCORE_KEY, "left")
