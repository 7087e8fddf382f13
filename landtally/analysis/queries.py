"""Entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from landtally.analysis import (
    comparisons,
    emissions,
    groupings,
    infilling,
    intercomparison,
    land,
    series,
    sketches,
    trade_offs,
    transitions,
    uncertainty,
)
from landtally.sinks.tables import write_table
from landtally.sources.tables import read_facts, read_table
from landtally.storage.workspace import work_folder


def scenario_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scenario's results to the corresponding baseline results."""
    return comparisons.scenario_vs_baseline(read_facts(spark, data_dir))


def largest_scenario_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's top five regions and items by deviation from the baseline in 2050."""
    return comparisons.largest_scenario_effects(
        _read_published_reports(spark, data_dir)
    )


def ensemble_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and exact percentiles of each result across all scenarios."""
    return comparisons.ensemble_spread(read_facts(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's published result to the median of all models that report it."""
    return intercomparison.model_comparison(_read_published_reports(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models whose scenario result is above, below or equal to their baseline."""
    return intercomparison.compute_model_agreement(
        _read_published_reports(spark, data_dir)
    )


def uncertainty_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the variance of each published result into model and scenario components."""
    return uncertainty.uncertainty_sources(_read_published_reports(spark, data_dir))


def infill_omitted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infill submissions from their nearest models, write them, and return the infilled rows."""
    completed = infilling.infill_reports(_read_published_reports(spark, data_dir))
    stored = write_table(
        completed, work_folder(spark, "infilling"), "completed_reports"
    )
    return stored.where(isnotnull("donor"))


def harmonise_to_base_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale published series to the 2020 cross-model median, phasing out the correction."""
    return intercomparison.harmonise_to_base_year(
        _read_published_reports(spark, data_dir)
    )


def series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each published series to 2020 and compute its annual growth."""
    return series.compute_series_growth(_read_published_reports(spark, data_dir))


def interpolate_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate all published series onto a common five-year grid."""
    return series.interpolate_years(_read_published_reports(spark, data_dir))


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each published series."""
    return series.fit_series_trends(_read_published_reports(spark, data_dir))


def cumulative_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative greenhouse gas emissions since 2020, per run, region and source."""
    return emissions.cumulative_emissions(read_facts(spark, data_dir))


def emission_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in emissions since 2020 into population, affluence and intensity."""
    return emissions.decompose_emissions(read_facts(spark, data_dir))


def consumption_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each commodity's emissions to the consuming regions based on trade flows."""
    return emissions.consumption_emissions(read_facts(spark, data_dir))


def land_use_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published land class's share of all classes, along with its initial share."""
    return land.land_use_shares(_read_published_reports(spark, data_dir))


def balance_land_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust published land areas towards both their regional and world totals."""
    return land.balance_land_areas(_read_published_reports(spark, data_dir))


def land_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area converted between each pair of land classes, per run, region and period."""
    return transitions.compute_land_transitions(read_facts(spark, data_dir))


def efficient_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the runs that are Pareto-efficient in emissions, carbon price and forest area."""
    return trade_offs.flag_pareto_efficient_runs(read_facts(spark, data_dir))


def regroup_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum additive quantities by region group."""
    region_groups = read_table(spark, data_dir, "region_groups")
    return groupings.regroup_regions(read_facts(spark, data_dir), region_groups)


def weighted_group_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crop yields per region group, weighted by harvested area."""
    region_groups = read_table(spark, data_dir, "region_groups")
    return groupings.compute_weighted_group_yields(
        read_facts(spark, data_dir), region_groups
    )


def item_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up commodities and land classes to every level of the item hierarchy."""
    item_tree = read_table(spark, data_dir, "item_tree")
    return groupings.item_tree_rollup(read_facts(spark, data_dir), item_tree)


def per_capita_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per capita food, consumption, income, water use and emissions."""
    return groupings.per_capita_series(read_facts(spark, data_dir))


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and runs per variable."""
    return sketches.estimate_series_counts(read_table(spark, data_dir, "output_ag"))


def approx_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical ranges per variable and item, as plausibility bounds for new output."""
    return sketches.estimate_value_ranges(read_table(spark, data_dir, "output_ag"))


def _read_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_reports")
