"""Compare published results across models, the main purpose of the reporting template."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    try_divide,
)

from landtally.analysis.comparisons import (
    BASELINE_NAME,
    NO_EFFECT_THRESHOLD,
    join_baseline,
)
from landtally.analysis.series import BASE_YEAR
from landtally.operators.joins import null_safe_join
from landtally.operators.means import average_report_values
from landtally.schema import SERIES_KEY, exclude_columns

_CROSS_MODEL_SERIES_KEY = exclude_columns(SERIES_KEY, "model")


def model_comparison(reports: DataFrame) -> DataFrame:
    """Compare each model's value to the median of all models that report the same result.

    Duplicates are averaged first, so each window partition has one row per model.
    """
    result_window = Window.partitionBy(*_CROSS_MODEL_SERIES_KEY, "year")
    return (
        average_report_values(reports.where(isnotnull("model")))
        .select(
            *SERIES_KEY,
            "year",
            "value",
            count("*").over(result_window).alias("models"),
            percentile("value", 0.5).over(result_window).alias("median_value"),
        )
        .where(col("models") > 1)
        .withColumn("ratio", try_divide("value", "median_value"))
    )


def compute_model_agreement(
    reports: DataFrame, baseline: str = BASELINE_NAME
) -> DataFrame:
    """Measure model agreement on the direction of a scenario's effect on each result.

    Each model is compared with its own baseline, so level differences between models are ignored.
    ``agreement`` is the share of models with the most common direction: higher, lower or same.
    """
    effect = col("value") - col("base_value")
    tolerance = NO_EFFECT_THRESHOLD * F.abs("base_value")
    directions = {
        "higher": effect > tolerance,
        "lower": effect < -tolerance,
        "same": F.abs(effect) <= tolerance,
    }
    direction_counts = [
        count_if(condition).alias(name) for name, condition in directions.items()
    ]
    return (
        join_baseline(reports.where(isnotnull("model")), baseline)
        .groupBy(*_CROSS_MODEL_SERIES_KEY, "year")
        .agg(count("*").alias("models"), *direction_counts)
        .where(col("models") > 1)
        .withColumn("agreement", greatest(*directions) / col("models"))
    )


def harmonise_to_base_year(
    reports: DataFrame, base_year: int = BASE_YEAR, end_year: int = 2080
) -> DataFrame:
    """Scale each series to the cross-model median in the base year to isolate trend differences.

    The ``factor`` applies in full up to ``base_year`` and converges linearly to 1 by ``end_year``.
    It is always 1 if no other model reports the series in the base year, or if the base-year value
    is zero or differs in sign from the median.
    """
    if end_year <= base_year:
        raise ValueError("The end year must lie after the base year")
    base_ratios = model_comparison(reports.where(col("year") == base_year)).where(
        col("ratio") > 0
    )
    corrections = base_ratios.select(
        *SERIES_KEY, (1 / col("ratio") - 1).alias("correction")
    )
    clamped_year = least(greatest("year", lit(base_year)), lit(end_year))
    correction_weight = (end_year - clamped_year) / (end_year - base_year)
    factor = 1 + coalesce("correction", lit(0.0)) * correction_weight
    return (
        null_safe_join(average_report_values(reports), corrections, SERIES_KEY, "left")
        .select(*SERIES_KEY, "year", "value", factor.alias("factor"))
        .withColumn("harmonised", col("value") * col("factor"))
    )
