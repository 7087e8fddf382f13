"""Infill missing series in submissions using the most similar model as the donor.

Duplicates are averaged first, so the joins only pair models within a single result or series, and
the work is distributed across all results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
)

from landtally.operators.joins import null_safe_join, materialize_lookup
from landtally.operators.means import average_report_values
from landtally.schema import SERIES_KEY, exclude_columns
from landtally.storage.workspace import checkpoint

_CROSS_MODEL_SERIES_KEY = exclude_columns(SERIES_KEY, "model")
# Round distances so that floating-point summation order does not break ties.
_DISTANCE_DIGITS = 12


def infill_reports(reports: DataFrame) -> DataFrame:
    """Return each model's mean values plus its infilled series, tagged with their ``donor``.

    Within a scenario, a series is missing from a model if the model covers its region and at least
    two other models report it. The series is copied, unscaled, from the nearest model that reports
    it, with ties broken by name. Models with no results in common cannot be donors for each other,
    and infilled values are never used to infill other models.
    """
    points = checkpoint(average_report_values(reports.where(isnotnull("model"))))
    reported_series = checkpoint(points.select(*SERIES_KEY).distinct())
    donor_series = (
        reported_series.withColumnRenamed("model", "donor")
        .withColumn(
            "reporters",
            collect_set("donor").over(Window.partitionBy(*_CROSS_MODEL_SERIES_KEY)),
        )
        .where(size("reporters") > 1)
    )
    candidates = null_safe_join(
        donor_series,
        materialize_lookup(compute_model_distances(points)),
        ["scenario", "donor"],
    )
    missing_series = candidates.where(~array_contains("reporters", col("model")))
    covered_regions = materialize_lookup(
        reported_series.select("model", "scenario", "region").distinct()
    )
    nearest_donors = (
        null_safe_join(
            missing_series, covered_regions, covered_regions.columns, "left_semi"
        )
        .groupBy(*SERIES_KEY)
        .agg(F.min(struct("distance", "donor"))["donor"].alias("donor"))
    )
    infilled = null_safe_join(
        points.withColumnRenamed("model", "donor"),
        nearest_donors,
        [*_CROSS_MODEL_SERIES_KEY, "donor"],
    )
    completed = points.unionByName(infilled, allowMissingColumns=True)
    return completed.select(*SERIES_KEY, "year", "value", "donor")


def compute_model_distances(points: DataFrame) -> DataFrame:
    """Compute the mean relative difference over shared results, per scenario, model and donor."""
    donor_points = points.withColumnsRenamed({"model": "donor", "value": "other"})
    value = col("value")
    donor_value = col("other")
    relative_diff = coalesce(
        try_divide(F.abs(value - donor_value), F.abs(value) + F.abs(donor_value)),
        lit(0.0),
    )
    return (
        null_safe_join(points, donor_points, [*_CROSS_MODEL_SERIES_KEY, "year"])
        .where(col("model") != col("donor"))
        .groupBy("scenario", "model", "donor")
        .agg(F.round(avg(relative_diff), _DISTANCE_DIGITS).alias("distance"))
    )
