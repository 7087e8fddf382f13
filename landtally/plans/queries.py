"""Queries that expose stages and views of the conversion over the tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from landtally.operators import rules
from landtally.operators.template import pivot_by_year
from landtally.plans import extracts, report
from landtally.plans.profiles import COMPREHENSIVE_PRESETS, load_profile, load_profiles
from landtally.schema import FACT_COLUMNS, SERIES_KEY, exclude_columns
from landtally.sources.layouts import bind_legacy_columns
from landtally.sources.settings import read_rulebook
from landtally.sources.tables import read_facts, read_table
from landtally.vocabulary import GAS_DIVISOR


def standard_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard report as a lazy DataFrame for downstream use, without writing a file."""
    profile = load_profile(spark, "standard", data_dir)
    return report.build_report(read_table(spark, data_dir, "output_ag"), profile)


def report_wide_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the standard report to one row per series and one column per decade."""
    return pivot_by_year(
        standard_report_rows(spark, data_dir), exclude_columns(SERIES_KEY, "model")
    )


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered rule output, with each row's rule name and source row count."""
    return rules.apply_rules(
        read_facts(spark, data_dir), read_rulebook(spark, data_dir)
    )


def dry_matter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yields and market flows in dry matter, mapped to their reporting codes."""
    return extracts.dry_matter_series(read_facts(spark, data_dir))


def general_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators matched by the folder's ``general`` rules, in their reporting units."""
    rulebook = read_rulebook(spark, data_dir).named("general")
    return rules.recode_facts(read_facts(spark, data_dir), rulebook).select(
        *FACT_COLUMNS
    )


def gas_emissions(
    spark: SparkSession, data_dir: str, divisor: float = GAS_DIVISOR
) -> DataFrame:
    """Return methane and nitrous oxide masses, rescaled and relabelled."""
    return extracts.gas_emissions(read_facts(spark, data_dir), divisor)


def protein_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-capita protein supply and intake."""
    return extracts.protein_series(read_facts(spark, data_dir))


def land_noncrop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total land and the non-cropland classes."""
    return extracts.land_noncrop(read_facts(spark, data_dir))


def land_cropland_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total cropland per region, scenario and year."""
    return extracts.land_cropland_total(read_facts(spark, data_dir))


def food_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return food use including waste, per commodity, region, scenario and year."""
    return extracts.food_total(read_facts(spark, data_dir))


def fertiliser_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nitrogen and phosphorus use, summed over inorganic and organic sources."""
    return extracts.fertiliser_totals(read_facts(spark, data_dir))


def scenario_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requested, exported and missing scenarios for each comprehensive preset."""
    profiles = load_profiles(spark, COMPREHENSIVE_PRESETS, data_dir)
    raw_df = read_table(spark, data_dir, "output_ag")
    available_df = report.available_scenarios(raw_df, profiles["comprehensive"])
    return report.scenario_counts(available_df, profiles)


def scenario_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every scenario of the legacy conversion, including those with no rows after filtering."""
    raw_df = bind_legacy_columns(read_table(spark, data_dir, "output_legacy"))
    return report.scenario_inventory(raw_df, load_profile(spark, "legacy", data_dir))
