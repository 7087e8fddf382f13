"""Predict each indicator of a run from its other indicators, for any number of indicators.

A full covariance matrix would grow quadratically with the number of indicators. Instead, each
indicator gets its own small ridge regression across runs, with two kinds of predictor:

* a random projection of all other indicators, which captures structure that many of them share;
* its nearest neighbours by correlation (the ``partner`` column), which capture relationships that
  only a few indicators share.

Predictions are leave-one-out, so an anomalous run cannot bias the fit used to score it.
"""

import math
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from landtally.operators.joins import broadcast_if_measured_small, materialize_lookup
from landtally.storage.workspace import checkpoint
from landtally.tasks import distribute_package

_NUM_PROJECTIONS = 16
_NUM_NEIGHBOURS = 3
# Correlations are estimated from a count sketch of the runs with this many buckets.
_PROFILE_BUCKETS = 512
_TILE_INDICATORS = 1024
_RUNS_PER_SLICE = 50_000
# Fraction of an indicator's variance treated as noise, to avoid overfitting when runs are few.
_SELF_WEIGHT = 0.05


def predict_from_other_indicators(observations_df: DataFrame) -> DataFrame:
    """Return each observation with its ``expected`` value and standardised residual, ``departure``.

    ``observations_df`` has one row per ``run`` and ``indicator``, with the ``observed`` value (near
    zero for a typical run), its ``noise`` variance, and the inlier flag ``sound``. Outliers are
    scored like any other row, but are excluded from both the predictors and the training data.
    """
    observations_df = observations_df.withColumn("id", xxhash64(to_json("indicator")))
    is_inlier = col("sound")
    observed = col("observed")
    indicator_noise = _SELF_WEIGHT * coalesce(
        avg(when(is_inlier, observed**2)), lit(0.0)
    )
    scales_df = observations_df.groupBy("id").agg(
        indicator_noise.alias("own_noise"),
        sqrt(avg("noise") + indicator_noise).alias("scale"),
        count("*").alias("runs"),
    )
    scales_df = checkpoint(scales_df)
    num_indicators, max_runs = scales_df.agg(count("*"), F.max("runs")).first()
    # After scaling, every indicator and every projection has roughly unit noise variance.
    scaled_df = observations_df.join(
        broadcast_if_measured_small(scales_df.drop("runs")), "id"
    ).withColumn("signal", when(is_inlier, observed / col("scale")).otherwise(0.0))
    examples = checkpoint(_add_predictors(checkpoint(scaled_df), num_indicators))

    scale = col("scale")
    expected = col("mean") * scale
    variance = col("variance") * scale**2 + col("noise") + col("own_noise")
    return (
        _add_leave_one_out_fits(examples, max_runs or 1)
        .withColumns(
            {"expected": expected, "departure": (observed - expected) / sqrt(variance)}
        )
        .select("run", "indicator", "observed", "expected", "departure")
    )


def _random_sign(*columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), 2) * 2.0 - 1.0


def _add_predictors(scaled_df: DataFrame, num_indicators: int) -> DataFrame:
    """Add ``terms``: the target signal, its neighbours' signals and projections of all others."""
    norm = math.sqrt(max(num_indicators, _NUM_PROJECTIONS))
    contributions = [
        col("signal") * _random_sign("id", lit(i)) / norm
        for i in range(_NUM_PROJECTIONS)
    ]
    projections_df = scaled_df.groupBy("run").agg(
        array(*map(F.sum, contributions)).alias("projections")
    )
    signals_by_rank = [
        F.sum(when(col("rank") == i + 1, col("signal"))) for i in range(_NUM_NEIGHBOURS)
    ]
    neighbours_df = (
        scaled_df.select("run", col("id").alias("partner"), "signal")
        .join(
            materialize_lookup(_find_correlated_indicators(scaled_df, num_indicators)),
            "partner",
        )
        .groupBy("run", "id")
        .agg(array(*signals_by_rank).alias("partners"))
    )
    terms = array(
        "signal",
        *(coalesce(col("partners")[i], lit(0.0)) for i in range(_NUM_NEIGHBOURS)),
        *(
            col("projections")[i] - contribution
            for i, contribution in enumerate(contributions)
        ),
    )
    joined_df = scaled_df.join(projections_df, "run").join(
        neighbours_df, ["run", "id"], "left"
    )
    return joined_df.select(*scaled_df.columns, terms.alias("terms"))


def _find_correlated_indicators(scaled_df: DataFrame, num_indicators: int) -> DataFrame:
    """Rank the most correlated ``partner`` indicators per ``id``, searching in fixed-size tiles."""
    bucket = pmod(F.hash("run"), _PROFILE_BUCKETS).alias("slot")
    sketches_df = (
        scaled_df.groupBy("id", bucket)
        .agg(F.sum(col("signal") * _random_sign("run")).alias("total"))
        .groupBy("id")
        .agg(collect_list(struct("slot", "total")).alias("profile"))
    )
    num_blocks = max(1, math.ceil(num_indicators / _TILE_INDICATORS))
    block = pmod("id", num_blocks).alias("block")
    other_block = explode(lit([*range(num_blocks)])).alias("met")
    tiled_df = sketches_df.select(
        "id", "profile.slot", "profile.total", block, other_block
    )

    def find_top_neighbours(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        ids = tile["id"].to_numpy()
        vectors = np.zeros((len(tile), _PROFILE_BUCKETS))
        for vector, buckets, totals in zip(vectors, tile["slot"], tile["total"]):
            vector[buckets] = totals / (np.linalg.norm(totals) or 1.0)
        pair_mask = tile["met"].to_numpy()[:, None] == tile["block"].to_numpy()
        similarity = np.abs(vectors @ vectors.T) * (pair_mask & (ids[:, None] != ids))
        top_indices = np.argsort(-similarity, axis=1, kind="stable")[
            :, :_NUM_NEIGHBOURS
        ]
        top_scores = np.take_along_axis(similarity, top_indices, axis=1).ravel()
        return pd.DataFrame(
            {
                "id": np.repeat(ids, top_indices.shape[1]),
                "partner": ids[top_indices].ravel(),
                "likeness": top_scores,
            }
        )

    similarity_window = Window.partitionBy("id").orderBy(desc("likeness"), "partner")
    return (
        tiled_df.withColumn(
            "tile", least("block", "met") * num_blocks + greatest("block", "met")
        )
        .groupBy("tile")
        .applyInPandas(find_top_neighbours, "id long, partner long, likeness double")
        .where(col("likeness") > 0)
        .select("id", "partner", row_number().over(similarity_window).alias("rank"))
        .where(col("rank") <= _NUM_NEIGHBOURS)
    )


def _add_leave_one_out_fits(examples: DataFrame, max_runs: int) -> DataFrame:
    """Add the leave-one-out predictive ``mean`` and ``variance`` of the first term given the rest.

    An indicator's moments are replicated once per slice of its runs rather than once per run.
    """
    outer_product = flatten(
        transform("terms", lambda a: transform("terms", lambda b: a * b))
    )
    summed = vector_to_array(Summarizer.sum(array_to_vector(outer_product)))
    num_slices = math.ceil(max_runs / _RUNS_PER_SLICE)
    moments = (
        examples.where("sound")
        .groupBy(col("id").alias("of"))
        .agg(summed.alias("moments"), count("*").alias("runs"))
        .withColumn("for_slice", explode(sequence(lit(0), lit(num_slices - 1))))
    )
    sliced_df = examples.withColumn("slice", pmod(F.hash("run"), num_slices))
    template_df = sliced_df.drop("terms").withColumns(
        dict.fromkeys(("mean", "variance"), lit(0.0))
    )
    distribute_package(examples.sparkSession)
    cogrouped = sliced_df.groupBy("id", "slice").cogroup(
        moments.groupBy("of", "for_slice")
    )
    return cogrouped.applyInArrow(_fit_slice, template_df.schema)


def _fit_slice(examples: pa.Table, moments: pa.Table) -> pa.Table:
    num_terms = 1 + _NUM_NEIGHBOURS + _NUM_PROJECTIONS
    terms = (
        examples["terms"].combine_chunks().flatten().to_numpy().reshape(-1, num_terms)
    )
    predictions = np.zeros((2, len(terms)))
    for stats, in_sample in product(moments.to_pylist(), (False, True)):
        row_mask, num_train_runs = (
            examples["sound"].to_numpy() == in_sample,
            stats["runs"] - in_sample,
        )
        if num_train_runs:
            summed = np.reshape(stats["moments"], (num_terms, num_terms))
            full_fit, neighbours_fit = (
                _fit_leave_one_out_ridge(
                    terms[row_mask, :n], summed[:n, :n], num_train_runs, in_sample
                )
                for n in (num_terms, 1 + _NUM_NEIGHBOURS)
            )
            # Use the neighbours-only model where the projections would only add noise.
            predictions[:, row_mask] = np.where(
                full_fit[1] <= neighbours_fit[1], full_fit, neighbours_fit
            )
    result = examples.drop_columns("terms").append_column("mean", [predictions[0]])
    return result.append_column("variance", [predictions[1]])


def _fit_leave_one_out_ridge(
    terms: np.ndarray, summed: np.ndarray, num_train_runs: int, in_sample: bool
) -> np.ndarray:
    """Return each row's predictive mean and variance, fitted on ``num_train_runs`` other runs.

    If ``in_sample``, each row is removed from the Gram matrix ``summed`` with a Sherman-Morrison
    rank-one update, so a single matrix inversion covers all rows.
    """
    targets = terms[:, 0] * in_sample
    predictors = terms[:, 1:] * in_sample
    gram_inv = np.linalg.inv(summed[1:, 1:] + num_train_runs * np.eye(len(summed) - 1))
    influence = predictors @ gram_inv
    loo_factors = 1 / (1 - np.vecdot(influence, predictors))
    xty = summed[1:, 0] - predictors * targets[:, None]
    weights = (
        xty @ gram_inv + influence * (loo_factors * np.vecdot(influence, xty))[:, None]
    )
    residual_var = (
        np.maximum(summed[0, 0] - targets**2 - np.vecdot(weights, xty), 0.0)
        / num_train_runs
    )
    # Generalised cross-validation: out-of-sample error grows with the effective degrees of freedom.
    dof = len(gram_inv) - num_train_runs * (
        np.trace(gram_inv) + loo_factors * np.vecdot(influence, influence)
    )
    variances = residual_var / (1 - dof / (num_train_runs + 1)) ** 2
    return np.array([np.vecdot(weights, terms[:, 1:]), variances])
