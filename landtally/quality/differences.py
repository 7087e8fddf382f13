"""Diffs between two conversions of the same export, or two versions of the same report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from landtally.functions.numbers import is_finite
from landtally.operators.columns import assign_constants, union_by_name
from landtally.operators.joins import null_safe_join, materialize_lookup
from landtally.operators.means import side_by_side
from landtally.operators.template import distinct_scenarios
from landtally.schema import REPORT_KEY, exclude_columns
from landtally.storage.workspace import checkpoint


def migration_diff(legacy_report: DataFrame, standard_report: DataFrame) -> DataFrame:
    """Return each region, item, variable and year whose row count differs between the reports."""
    combined_df = union_by_name(
        assign_constants(legacy_report, is_legacy=True),
        assign_constants(standard_report, is_legacy=False),
    )
    return (
        combined_df.groupBy("region", "item", "variable", "year")
        .agg(
            count_if("is_legacy").alias("legacy_rows"),
            count_if(~col("is_legacy")).alias("standard_rows"),
        )
        .where(col("legacy_rows") != col("standard_rows"))
    )


def revision_diff(
    old_report: DataFrame, new_report: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return the keys a model's new report adds, removes, or changes by more than ``tolerance``.

    Compares the mean of the finite values, and only for scenarios with finite values in both
    reports.
    """
    old_scenarios = materialize_lookup(
        distinct_scenarios(old_report.where(is_finite()))
    )
    combined_df = union_by_name(
        assign_constants(old_report, is_new=False),
        assign_constants(
            null_safe_join(new_report, old_scenarios, ["scenario"], "left_semi"),
            is_new=True,
        ),
    )
    pivot_conditions = {"old_value": ~col("is_new"), "new_value": col("is_new")}
    paired_df = checkpoint(
        side_by_side(
            combined_df, exclude_columns(REPORT_KEY, "model"), pivot_conditions
        )
    )

    old_value = col("old_value")
    new_value = col("new_value")
    status = (
        when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .when(F.abs(new_value - old_value) > tolerance * F.abs(old_value), "changed")
    )
    diff_df = paired_df.withColumn("status", status).where(isnotnull("status"))
    common_scenarios = materialize_lookup(
        distinct_scenarios(paired_df.where(new_value.isNotNull()))
    )
    return null_safe_join(diff_df, common_scenarios, ["scenario"], "left_semi")
