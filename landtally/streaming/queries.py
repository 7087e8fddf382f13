"""Streaming jobs, each backfilled from the deliveries stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from landtally.plans.profiles import load_profile
from landtally.sources.settings import read_rulebook
from landtally.sources.tables import read_table
from landtally.storage.workspace import work_folder
from landtally.streaming import consumers
from landtally.streaming.feed import replay_feed, estimate_state_partitions


def stream_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert facts to template rows as they arrive, for the rules that need no aggregation."""
    feed, folder, partitions = _prepare_backfill(spark, data_dir)
    profile = load_profile(spark, "standard", data_dir)
    return consumers.consume_report_rows(feed, profile, folder, partitions)


def stream_current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each fact, handling duplicate and late deliveries."""
    feed, folder, partitions = _prepare_backfill(spark, data_dir)
    return consumers.consume_current_facts(feed, folder, partitions)


def stream_rule_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain cropland, food and fertiliser totals as facts are corrected and withdrawn."""
    feed, folder, partitions = _prepare_backfill(spark, data_dir)
    return consumers.consume_rule_totals(
        feed, read_rulebook(spark, data_dir), folder, partitions
    )


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that each run produces per hour, and how many of them arrive late."""
    feed, folder, partitions = _prepare_backfill(spark, data_dir)
    return consumers.consume_run_progress(feed, folder, partitions)


def _prepare_backfill(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str, int]:
    """Return the replayed delivery stream, a new output directory and the state partition count."""
    deliveries_df = read_table(spark, data_dir, "fact_deliveries")
    folder = work_folder(spark, "stream")
    return (
        replay_feed(deliveries_df, f"{folder}/feed"),
        folder,
        estimate_state_partitions(deliveries_df),
    )
