"""Log-linear regression of emissions on the carbon price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, regr_intercept, regr_slope

from landtally.operators.means import pivot_headline_indicators
from landtally.schema import SCENARIO_PARTS

_MIN_POINTS = 3
_MIN_PRICE_SPAN = 1.0


def carbon_price_response(facts: DataFrame) -> DataFrame:
    """Fit ``emissions = unpriced * factor ** price`` per pathway, region and year.

    Uses least squares on log emissions, with one data point per run and scenario.
    Groups with too few points or a near-constant price are dropped.
    """
    key_cols = ["allrun", *SCENARIO_PARTS, "anyregion", "year"]
    price = col("carbon_price")
    log_emissions = log("emissions")
    return (
        pivot_headline_indicators(facts, key_cols, ["carbon_price", "emissions"])
        .where(col("emissions") > 0)
        .groupBy("allscen1", "anyregion", "year")
        .agg(
            count("*").alias("points"),
            exp(regr_intercept(log_emissions, price)).alias("unpriced_emissions"),
            exp(regr_slope(log_emissions, price)).alias("factor_per_dollar"),
            (F.max(price) - F.min(price)).alias("price_span"),
        )
        .where((col("points") >= _MIN_POINTS) & (col("price_span") >= _MIN_PRICE_SPAN))
        .drop("price_span")
    )
