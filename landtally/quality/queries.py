"""Queries that run the data quality checks on the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from landtally.operators.filters import filter_matching
from landtally.plans.profiles import DEFAULT_MODEL, load_profile, load_profiles
from landtally.plans.queries import standard_report_rows
from landtally.plans.report import build_report
from landtally.quality import (
    balances,
    coverage,
    differences,
    history,
    identities,
    labels,
    repeats,
    series,
    submissions,
)
from landtally.sources.layouts import bind_legacy_columns
from landtally.sources.settings import read_rulebook
from landtally.sources.tables import read_facts, read_table
from landtally.storage.workspace import work_folder


def unmatched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the variables and units that the conversion drops because no rule matches."""
    return coverage.unmatched_facts(
        read_facts(spark, data_dir), read_rulebook(spark, data_dir)
    )


def fact_fate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's facts that are reported, or dropped at each step of the standard report."""
    profile = load_profile(spark, "standard", data_dir)
    return coverage.fact_fate_ledger(read_facts(spark, data_dir), profile)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches per run and rule, showing which variables each report will be missing."""
    return coverage.rule_coverage(
        read_facts(spark, data_dir), read_rulebook(spark, data_dir)
    )


def duplicate_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the standard report, which mostly come from merged runs."""
    return repeats.duplicate_report_keys(standard_report_rows(spark, data_dir))


def suspect_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals with a missing or double-counted member, mixed runs or a null input."""
    return repeats.suspect_totals(
        read_facts(spark, data_dir), read_rulebook(spark, data_dir)
    )


def identical_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with identical results, indicating a copy or a policy switch with no effect."""
    return repeats.find_identical_runs(read_facts(spark, data_dir))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in padding or case, and the trim that would fix them."""
    return labels.label_spellings(read_table(spark, data_dir, "output_ag"))


def scenario_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct scenarios that map to the same name in a report."""
    return labels.scenario_label_collisions(read_table(spark, data_dir, "output_ag"))


def world_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that world rows equal the sum of the regions, and show how much of it is reported."""
    return balances.world_total_check(read_facts(spark, data_dir))


def land_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the land classes sum to total land in every run, region and year."""
    return balances.land_balance_check(read_facts(spark, data_dir))


def market_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commodity markets where supply does not match demand."""
    return balances.market_balance_check(read_facts(spark, data_dir))


def accounting_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each run's derived variables are inconsistent with their components."""
    return identities.accounting_identity_check(read_facts(spark, data_dir))


def emission_scale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's gas masses are actually in megatonnes."""
    return balances.emission_scale_check(read_facts(spark, data_dir))


def series_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years that spike or dip tenfold against both neighbours, a sign of unit errors."""
    return series.find_series_spikes(read_facts(spark, data_dir))


def missing_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decades missing from a published series but present elsewhere in its submission."""
    return series.find_missing_years(read_table(spark, data_dir, "published_reports"))


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate published rows against the template, quarantine invalid ones and count errors."""
    return submissions.validate_submissions(
        read_table(spark, data_dir, "published_reports"),
        load_profile(spark, "standard", data_dir),
        work_folder(spark, "validation"),
    )


def validate_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every published variable against historical observations and write out the misses."""
    return history.validate_against_history(
        read_table(spark, data_dir, "published_reports"),
        read_table(spark, data_dir, "observed_history"),
        work_folder(spark, "validation"),
    )


def legacy_migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row count mismatches between the legacy and standard conversions of one export."""
    raw = bind_legacy_columns(read_table(spark, data_dir, "output_legacy"))
    profiles = load_profiles(spark, ["legacy", "standard"], data_dir)
    return differences.migration_diff(
        build_report(raw, profiles["legacy"]),
        build_report(raw, replace(profiles["standard"], keep_scenario=())),
    )


def report_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a new standard report against its published version."""
    published_df = filter_matching(
        read_table(spark, data_dir, "published_reports"), model=DEFAULT_MODEL
    )
    return differences.revision_diff(
        published_df, standard_report_rows(spark, data_dir)
    )
