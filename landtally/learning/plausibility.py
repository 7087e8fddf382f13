"""Multivariate anomaly scoring: rank runs by how inconsistent their results are with each other.

A high carbon price is plausible and so are high emissions, but not both in one run. To detect this:

1. Express every result as its relative deviation from the median of all runs.
2. Average those deviations per run and indicator (a variable and unit) to get ``observed``.
3. Predict each observed value from the run's other indicators, using a fit on all other runs.
4. Standardise the residual to get the indicator's ``departure``. The score is a high-order power
   mean of these residuals, so a single inconsistency stands out among hundreds of indicators.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    percentile_approx,
    signum,
    struct,
    try_divide,
    var_samp,
    when,
)

from landtally.learning.comovement import predict_from_other_indicators
from landtally.operators.joins import null_safe_join
from landtally.operators.means import average_by_key
from landtally.operators.ordering import add_row_numbers
from landtally.schema import FACT_KEY, SCENARIO_PARTS, exclude_columns
from landtally.storage.workspace import checkpoint

_RESULT_KEY = exclude_columns(FACT_KEY, *SCENARIO_PARTS)
_INDICATOR_KEY = ("var_id", "var_unit")

# A deviation of twenty times the typical value is an outlier: scored, but excluded from training.
_OUTLIER_THRESHOLD = math.asinh(20)
# Minimum noise variance: any observed value may be off by half a percent.
_NOISE_FLOOR = 0.005**2
_SCORE_NORM_ORDER = 8


def implausible_runs(facts: DataFrame) -> DataFrame:
    """Rank runs by descending anomaly ``score`` and report each run's most anomalous indicator.

    ``observed`` is that indicator's mean relative deviation, about 0.1 for ten percent above the
    median run, and ``expected`` is the value predicted from the other indicators. A typical run
    scores 1 to 2. A result is used if at least two runs report it, with a higher noise estimate for
    smaller samples. ``uncompared`` counts the results that no other run reports; a run with only
    such results has a null score and ranks last.
    """
    run_facts_df = facts.where(isnotnull("allrun"))
    deviations_df = checkpoint(_compute_relative_deviations(run_facts_df))
    observations_df = deviations_df.where(isnotnull("observed")).select(
        col("allrun").alias("run"),
        struct(*_INDICATOR_KEY).alias("indicator"),
        "observed",
        "noise",
        (F.abs("observed") < _OUTLIER_THRESHOLD).alias("sound"),
    )
    scores_df = (
        predict_from_other_indicators(observations_df)
        .groupBy(col("run").alias("allrun"))
        .agg(
            F.pow(
                avg(F.pow("departure", _SCORE_NORM_ORDER)), 1 / _SCORE_NORM_ORDER
            ).alias("score"),
            count("*").alias("indicators"),
            F.max(
                struct(F.abs("departure"), "indicator", "observed", "expected")
            ).alias("worst"),
        )
    )
    uncompared_df = deviations_df.groupBy("allrun").agg(
        F.sum("uncompared").alias("uncompared")
    )
    runs_df = run_facts_df.select("allrun").distinct().join(scores_df, "allrun", "left")
    runs_df = runs_df.join(uncompared_df, "allrun", "left").select(
        "allrun",
        "score",
        *(coalesce(name, lit(0)).alias(name) for name in ("indicators", "uncompared")),
        "worst.indicator.*",
        "worst.observed",
        "worst.expected",
        coalesce(-col("score"), lit(math.inf)).alias("order"),
    )
    return add_row_numbers(runs_df, ["order", "allrun"], "place").drop("order")


def _compute_relative_deviations(facts: DataFrame) -> DataFrame:
    """Return the mean deviation, ``observed``, and its ``noise`` variance per run and indicator."""
    results_df = checkpoint(average_by_key(facts, ["allrun", *_RESULT_KEY]))
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], 1000)
    q1, median, q3 = (quartiles[index] for index in range(3))
    # The distance to the nearer quartile provides a scale for results centred on zero, such as net
    # trade. The maximum absolute value is the fallback for results that are mostly zero.
    scale_candidates = (
        F.abs(median) + least(median - q1, q3 - median),
        F.max(F.abs("value")),
    )
    scale = coalesce(
        *(when(candidate > 0, candidate) for candidate in scale_candidates), lit(1.0)
    )
    # The median of few runs is uncertain, but cap the spread so an outlier cannot mask itself.
    relative_iqr = least((q3 - q1) / scale, lit(1.0))
    baseline_df = results_df.groupBy(*_RESULT_KEY).agg(
        (count("*") > 1).alias("shared"),
        median.alias("median"),
        scale.alias("size"),
        (relative_iqr**2 / count("*")).alias("median_noise"),
    )
    relative_diff = when(col("shared"), (col("value") - col("median")) / col("size"))
    deviations_df = null_safe_join(results_df, baseline_df, _RESULT_KEY).withColumn(
        "deviation", signum(relative_diff) * asinh(F.abs(relative_diff))
    )
    # Isolated outliers are errors in single values, so include outliers only if they are the majority.
    inlier_deviation = when(F.abs("deviation") < _OUTLIER_THRESHOLD, col("deviation"))
    mostly_inliers = 2 * count(inlier_deviation) >= count("deviation")
    sampling_noise = coalesce(
        try_divide(var_samp(inlier_deviation), count(inlier_deviation)), lit(0.0)
    )
    median_noise = avg(when(col("shared"), col("median_noise")))
    return deviations_df.groupBy("allrun", *_INDICATOR_KEY).agg(
        when(mostly_inliers, avg(inlier_deviation))
        .otherwise(avg("deviation"))
        .alias("observed"),
        (_NOISE_FLOOR + sampling_noise + median_noise).alias("noise"),
        count_if(~col("shared")).alias("uncompared"),
    )
