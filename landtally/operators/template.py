"""Map rows to the eight-column template schema, and reshape the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, when

from landtally.functions.labels import scenario_label
from landtally.functions.numbers import finite_or_null
from landtally.schema import SCENARIO_PARTS, SERIES_KEY
from landtally.vocabulary import DECADES


def to_template(
    df: DataFrame,
    model: str,
    label_parts: Sequence[str] = SCENARIO_PARTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Project recoded rows to the template schema, preceded by any ``carry`` columns."""
    return df.select(
        *carry,
        lit(model).alias("model"),
        scenario_label(label_parts).alias("scenario"),
        col("anyregion").alias("region"),
        col("item_ag").alias("item"),
        col("var_id").alias("variable"),
        "year",
        col("var_unit").alias("unit"),
        "value",
    )


def distinct_scenarios(report: DataFrame) -> DataFrame:
    """Return the distinct scenario names in a report."""
    return report.select("scenario").distinct()


def pivot_by_year(
    report: DataFrame,
    series_keys: Sequence[str] = SERIES_KEY,
    years: Sequence[int] = DECADES,
) -> DataFrame:
    """Pivot to one row per series, with each year's mean finite value in a ``y<year>`` column.

    Conditional aggregation needs one shuffle where ``pivot`` needs two, and can also count rows.
    """
    means = [
        avg(when(col("year") == year, col("value"))).alias(f"y{year}") for year in years
    ]
    cleaned = report.withColumn("value", finite_or_null())
    return cleaned.groupBy(*series_keys).agg(*means, count("*").alias("source_rows"))
