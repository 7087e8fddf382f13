"""Decompose the variance of published results into model and scenario effects.

There are many scenarios but few models. Centering values on their scenario mean reduces the fit to
a least-squares problem in the model effects alone (the Frisch-Waugh-Lovell theorem), whose normal
equations are sums over scenarios. Spark aggregates those sums, and a UDF then solves a linear
system with one equation per model for each result, regardless of the number of scenarios.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from landtally.operators.means import average_report_values

RESULT_KEY = ("region", "item", "variable", "unit", "year")

# Values are treated as constant if their range is at most this fraction of the largest magnitude.
_SPREAD_TOLERANCE = 1e-6


def uncertainty_sources(reports: DataFrame) -> DataFrame:
    """Compute the share of each result's variance explained by model and by scenario.

    Only results with at least two models and two scenarios are returned. ``model_share`` and
    ``scenario_share`` are the R-squared of the one-way fits, and ``joint_share`` is that of the
    additive two-way fit. Missing model and scenario combinations are not imputed.
    """
    valid_reports = reports.where(isnotnull("model") & isnotnull("scenario"))
    size, mean = col("size"), col("mean")
    equations = _build_normal_equations(average_report_values(valid_reports))
    results = equations.groupBy(*RESULT_KEY).agg(
        F.sum(size).alias("points"),
        count_if(size > 0).alias("models"),
        F.sum("scenarios").alias("scenarios"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        (F.sum(size * mean) / F.sum(size)).alias("mean"),
        F.sum("within_model").alias("within_models"),
        F.sum("within_scenario").alias("within_scenarios"),
        collect_list(when(size > 0, struct(size, mean))).alias("levels"),
        collect_list(struct("model", "other", "weight", "excess")).alias("cells"),
    )
    between_models_ss = aggregate(
        "levels", lit(0.0), lambda acc, x: acc + x["size"] * (x["mean"] - mean) ** 2
    )
    min_value = col("lowest")
    max_value = col("highest")
    has_spread = max_value - min_value > _SPREAD_TOLERANCE * greatest(
        F.abs(min_value), F.abs(max_value)
    )
    total_ss = when(has_spread, col("within_models") + between_models_ss)
    one_way_rss = col("within_models"), col("within_scenarios")
    two_way_rss = least(
        *one_way_rss,
        greatest(one_way_rss[1] - _explained_sum_of_squares(col("cells")), lit(0.0)),
    )
    residuals = dict(
        zip(
            ("model_share", "scenario_share", "joint_share"),
            (*one_way_rss, two_way_rss),
        )
    )
    return results.where((col("models") > 1) & (col("scenarios") > 1)).select(
        *RESULT_KEY,
        "points",
        "models",
        "scenarios",
        *(
            (1 - try_divide(rss, total_ss)).alias(name)
            for name, rss in residuals.items()
        ),
    )


def _build_normal_equations(observations: DataFrame) -> DataFrame:
    """Compute a ``weight`` per result and model pair, with per-model aggregates on the diagonal."""
    scenarios = observations.groupBy(*RESULT_KEY, "scenario").agg(
        collect_list(struct("model", "value")).alias("entries"),
        avg("value").alias("centre"),
    )
    pairs = scenarios.select(
        *RESULT_KEY, "centre", col("entries.model").alias("present"), inline("entries")
    ).withColumn("other", explode("present"))
    on_diagonal = col("model") == col("other")
    value = when(on_diagonal, col("value"))
    deviation = value - col("centre")
    return pairs.groupBy(*RESULT_KEY, "model", "other").agg(
        F.sum(on_diagonal.cast("double") - 1 / F.size("present")).alias("weight"),
        coalesce(F.sum(deviation), lit(0.0)).alias("excess"),
        F.sum(deviation**2).alias("within_scenario"),
        count_if(on_diagonal & (col("model") == array_min("present"))).alias(
            "scenarios"
        ),
        count(value).alias("size"),
        avg(value).alias("mean"),
        (var_pop(value) * count(value)).alias("within_model"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )


def _explained_sum_of_squares(cells: Column) -> Column:
    """Return the sum of squares explained by model effects after controlling for scenario."""

    @arrow_udf("double")
    def solve(batch: pa.Array) -> pa.Array:
        models, other_models, weights, deviations = batch.flatten().flatten()
        result_ids = pc.list_parent_indices(batch).to_numpy()
        model_names = models.unique()
        keys = [
            result_ids << 32 | pc.index_in(axis, model_names).to_numpy()
            for axis in (models, other_models)
        ]
        unique_keys = np.unique(keys[0])
        offsets = np.searchsorted(unique_keys, np.arange(len(batch) + 1) << 32)
        rows, columns = (
            np.searchsorted(unique_keys, axis_keys) - offsets[result_ids]
            for axis_keys in keys
        )
        sizes = np.diff(offsets)
        explained_ss = np.zeros(len(batch))
        # Solve all results with the same number of models in one vectorized call.
        for size in np.unique(sizes):
            group_result_ids = np.flatnonzero(sizes == size)
            mask = sizes[result_ids] == size
            indices = np.searchsorted(group_result_ids, result_ids[mask]), rows[mask]
            matrices = np.zeros((len(group_result_ids), size, size))
            rhs = np.zeros((len(group_result_ids), size))
            matrices[*indices, columns[mask]] = weights.to_numpy()[mask]
            np.add.at(rhs, indices, deviations.to_numpy()[mask])
            # Use the pseudoinverse: effects are identified only up to a constant within each
            # connected component of models.
            inverses = np.linalg.pinv(matrices, rtol=1e-11, hermitian=True)
            explained_ss[group_result_ids] = np.einsum(
                "ri,rij,rj->r", rhs, inverses, rhs
            )
        return pa.array(explained_ss)

    return solve(cells)
