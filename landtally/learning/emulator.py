"""A surrogate model that predicts emissions from population, income and carbon price.

On a log-like (asinh) scale, emissions are modelled as an intercept per region and year plus a
linear response shared by all regions. The intercepts (``levels``) are stored in lookup tables
rather than one-hot encoded, so the model scales to any number of regions.
"""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    signum,
    sinh,
    when,
)

from landtally.operators.joins import null_safe_join
from landtally.operators.means import HEADLINE_NAMES, pivot_headline_indicators
from landtally.schema import exclude_columns
from landtally.storage.workspace import checkpoint

EXAMPLE_KEY = ("allrun", "anyregion", "year")

_REGION_YEAR_KEY = ("anyregion", "year")
_INPUT_FEATURES = exclude_columns(HEADLINE_NAMES, "emissions")

# The scale is logarithmic above this magnitude and linear below, to handle zeros and carbon sinks.
_ASINH_LINEAR_THRESHOLD = 1e-3
# Examples that differ from the typical value by this factor are outliers, excluded from training.
_OUTLIER_FACTOR = 10.0
# The largest exponent that still gives a finite double.
_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class EmissionEmulator:
    """A fitted emulator. Unseen region-years fall back to the regional, then global, intercept."""

    slopes: dict[str, float]
    price_limit: float
    cell_levels: DataFrame
    region_levels: DataFrame
    overall_level: float

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted`` emissions to rows with a region, a year and the three input features."""
        joined_df = null_safe_join(examples, self.cell_levels, _REGION_YEAR_KEY, "left")
        joined_df = null_safe_join(joined_df, self.region_levels, ["anyregion"], "left")
        intercept = coalesce("cell_level", "region_level", lit(self.overall_level))
        exponent = _clip(
            intercept + _linear_response(self.slopes, self.price_limit), _MAX_EXPONENT
        )
        predicted = sinh(exponent) * _ASINH_LINEAR_THRESHOLD
        return joined_df.select(*examples.columns, predicted.alias("predicted"))


def build_emission_examples(facts: DataFrame) -> DataFrame:
    """Pivot the four headline indicators by run, region and year, dropping rows with nulls."""
    return pivot_headline_indicators(facts, EXAMPLE_KEY).dropna()


def fit_emulator(examples: DataFrame) -> EmissionEmulator | None:
    """Fit an emulator, or return None if ``examples`` is empty. The input is read several times."""
    abs_price = F.abs("carbon_price")
    num_examples, p90_price = examples.agg(
        count("*"), percentile_approx(when(abs_price > 0, abs_price), 0.9)
    ).first()
    if num_examples == 0:
        return None
    price_limit = _OUTLIER_FACTOR * (p90_price or 0.0)
    slopes = _fit_slopes(examples.where(abs_price <= price_limit))
    intercept = _approx_median(
        _asinh_transform("emissions") - _linear_response(slopes, price_limit)
    )
    return EmissionEmulator(
        slopes,
        price_limit,
        cell_levels=examples.groupBy(*_REGION_YEAR_KEY).agg(
            intercept.alias("cell_level")
        ),
        region_levels=examples.groupBy("anyregion").agg(
            intercept.alias("region_level")
        ),
        overall_level=examples.agg(intercept).first()[0],
    )


def predict_held_out(facts: DataFrame, is_held_out: Column) -> DataFrame:
    """Return actual and predicted emissions for the held-out examples, training on the rest."""
    examples = checkpoint(build_emission_examples(facts))
    emulator = fit_emulator(examples.where(~is_held_out))
    test_df = examples.where(is_held_out).withColumnRenamed("emissions", "actual")
    if emulator is None:
        return test_df.select(
            *EXAMPLE_KEY, "actual", lit(None).cast("double").alias("predicted")
        )
    return emulator.predict(test_df).select(*EXAMPLE_KEY, "actual", "predicted")


def _fit_slopes(examples: DataFrame) -> dict[str, float]:
    """Fit the regression slopes on values centred on their region-year median."""
    scaled_df = examples.select(
        *_REGION_YEAR_KEY,
        *(_asinh_transform(name).alias(name) for name in HEADLINE_NAMES),
    )
    medians_df = scaled_df.groupBy(*_REGION_YEAR_KEY).agg(
        *(_approx_median(col(name)).alias(f"usual_{name}") for name in HEADLINE_NAMES)
    )
    centred_df = null_safe_join(scaled_df, medians_df, _REGION_YEAR_KEY).select(
        *((col(name) - col(f"usual_{name}")).alias(name) for name in HEADLINE_NAMES)
    )
    max_deviation = greatest(
        *map(F.abs, exclude_columns(HEADLINE_NAMES, "carbon_price"))
    )
    train_df = checkpoint(centred_df.where(max_deviation < math.log(_OUTLIER_FACTOR)))
    if train_df.isEmpty():
        return dict.fromkeys(_INPUT_FEATURES, 0.0)
    regression = LinearRegression(labelCol="emissions", solver="normal", regParam=1e-6)
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(array(*_INPUT_FEATURES)))
    )
    return dict(
        zip(_INPUT_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    )


def _asinh_transform(indicator: str) -> Column:
    value = col(indicator)
    if indicator == "carbon_price":
        return value
    # Spark's asinh loses all precision on large negative numbers.
    return signum(value) * asinh(F.abs(value) / _ASINH_LINEAR_THRESHOLD)


def _linear_response(slopes: dict[str, float], price_limit: float) -> Column:
    features = {name: _asinh_transform(name) for name in _INPUT_FEATURES}
    features["carbon_price"] = _clip(features["carbon_price"], price_limit)
    return sum(slopes[name] * value for name, value in features.items())


def _approx_median(value: Column) -> Column:
    return percentile_approx(value, 0.5)


def _clip(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))
