"""Publishing queries, each initialising a store in a new work folder from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from landtally.plans.profiles import load_profile
from landtally.plans.queries import standard_report_rows
from landtally.plans.report import build_report
from landtally.publishing import history, refresh
from landtally.publishing.deliveries import FactStore
from landtally.publishing.report_store import ReportStore
from landtally.sinks.tables import write_table
from landtally.sources.tables import read_table
from landtally.storage.workspace import work_folder


def publish_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new standard report into the published reports by report key."""
    store = _create_published_store(spark, data_dir)
    store.upsert(standard_report_rows(spark, data_dir))
    return store.reports_with_origin()


def publish_replace_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the published scenarios found in a new standard report, keeping all others."""
    store = _create_published_store(spark, data_dir)
    return store.replace_scenarios(standard_report_rows(spark, data_dir))


def merge_fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered reruns, corrections and withdrawals into the stored model output."""
    store = FactStore(
        work_folder(spark, "fact-store"), read_table(spark, data_dir, "output_ag")
    )
    store.merge(read_table(spark, data_dir, "fact_deliveries"))
    return store.facts()


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the standard report, then recompute only the scenarios affected by deliveries."""
    raw = read_table(spark, data_dir, "output_ag")
    profile = load_profile(spark, "standard", data_dir)
    store = ReportStore(work_folder(spark, "report-store"), build_report(raw, profile))
    refresh.refresh_report(
        store, raw, read_table(spark, data_dir, "fact_deliveries"), profile
    )
    return store.reports()


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of delivered facts with their validity periods."""
    history_df = history.build_fact_history(
        read_table(spark, data_dir, "fact_deliveries")
    )
    return write_table(history_df, work_folder(spark, "history"), "fact_history")


def _create_published_store(spark: SparkSession, data_dir: str) -> ReportStore:
    published_df = read_table(spark, data_dir, "published_reports")
    return ReportStore(work_folder(spark, "report-store"), published_df)
