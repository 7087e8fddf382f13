"""Validate submitted reports against the reporting template."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
)

from landtally.functions.numbers import is_finite
from landtally.operators.filters import in_years, is_excluded
from landtally.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    materialize_lookup,
)
from landtally.operators.rules import Rulebook
from landtally.plans.profiles import Profile
from landtally.schema import REPORT_COLUMNS, REPORT_KEY, SERIES_KEY, SUBMISSION_KEY
from landtally.sinks.tables import write_table

# Listed in the order the checks are applied.
VALIDATION_ERRORS = (
    "missing_field",
    "unknown_variable",
    "wrong_unit",
    "off_year",
    "excluded_code",
    "bad_value",
    "repeated_key",
)


def flag_validation_errors(reports: DataFrame, profile: Profile) -> DataFrame:
    """Return each report row with its first validation error in ``fault``, or null if valid."""
    checked_df = _with_row_errors(reports, profile)
    duplicate_keys = (
        checked_df.where(isnull("fault"))
        .groupBy(*REPORT_KEY)
        .agg(when(count("*") > 1, "repeated_key").alias("key_fault"))
        .where(isnotnull("key_fault"))
    )
    return null_safe_join(
        checked_df, materialize_lookup(duplicate_keys), REPORT_KEY, "left"
    ).select(*REPORT_COLUMNS, coalesce("fault", "key_fault").alias("fault"))


def validate_submissions(
    reports: DataFrame, profile: Profile, output_dir: str
) -> DataFrame:
    """Write accepted and quarantined rows, and return validation counts per model and scenario.

    A single write produces the ``outcome=accepted`` and ``outcome=quarantine`` partitions of
    ``submissions.parquet``.
    """
    error = col("fault")
    validated_df = flag_validation_errors(reports, profile).withColumn(
        "outcome", when(error.isNull(), "accepted").otherwise("quarantine")
    )
    return (
        write_table(validated_df, output_dir, "submissions", partition_by=["outcome"])
        .groupBy(*SUBMISSION_KEY)
        .agg(
            count("*").alias("row_count"),
            *(count_if(error == name).alias(name) for name in VALIDATION_ERRORS),
            count_if(error.isNull()).alias("accepted"),
        )
    )


def _with_row_errors(reports: DataFrame, profile: Profile) -> DataFrame:
    """Add a ``fault`` column with the first row-level check that fails."""
    missing_field = isnull("year")
    for column in SERIES_KEY:
        missing_field |= isnull(column) | (col(column) == "")
    excluded = is_excluded(
        region=profile.drop_region,
        item=profile.drop_item,
        variable=profile.drop_variable,
    )
    error = (
        when(missing_field, "missing_field")
        .when(isnull("allows_any_unit"), "unknown_variable")
        .when(
            ~(col("allows_any_unit") | array_contains("units", col("unit"))),
            "wrong_unit",
        )
        .when(~in_years(reports, profile.years), "off_year")
        .when(excluded, "excluded_code")
        .when(~is_finite(), "bad_value")
    )
    joined_df = reports.join(
        materialize_lookup(_allowed_units(profile.rulebook)), "variable", "left"
    )
    return joined_df.select(*REPORT_COLUMNS, error.alias("fault"))


def _allowed_units(rulebook: Rulebook) -> DataFrame:
    return (
        rulebook.rules.join(broadcast_if_small(rulebook.unit_maps), "unit_map", "left")
        .groupBy(col("dst_var").alias("variable"))
        .agg(
            bool_or(isnull("unit_map")).alias("allows_any_unit"),
            collect_set("dst_unit").alias("units"),
        )
    )
