"""Queries that run the batch jobs on the tables in a data directory.

Each writes to a new working directory and returns its output. To choose the destination, call
the job directly or use the CLI.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from landtally.functions.numbers import magnitude
from landtally.jobs.loading import load_exports, select_loaded_facts, store_clean_facts
from landtally.jobs.reports import (
    export_report,
    run_all_presets,
    run_legacy_report,
    run_report,
)
from landtally.jobs.resumable import ScenarioExport, open_legacy_export
from landtally.operators import ordering
from landtally.operators.columns import assign_constants, union_by_name
from landtally.plans.profiles import DEFAULT_MODEL, Profile, load_profile
from landtally.sinks.report_csv import read_report, report_path, write_report
from landtally.sinks.scenario_csv import read_by_scenario, write_by_scenario
from landtally.sinks.tables import write_table
from landtally.sources.csv_exports import check_headers
from landtally.sources.layouts import merge_layouts
from landtally.sources.settings import read_rulebook
from landtally.sources.tables import read_table, table_path
from landtally.storage.workspace import work_folder

CHOSEN_SCENARIOS = (
    "SSP2-REF-BASE",
    "SSP2-NA-BASE",
    "SSP1-TAX050_R0-BSALL",
    "SSP9-NONE-BASE",
)


def report_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, which writes model output in the eight-column template format."""
    return _run_report(spark, data_dir, "standard")


def report_chosen_scenarios(
    spark: SparkSession, data_dir: str, scenarios: tuple[str, ...] = CHOSEN_SCENARIOS
) -> DataFrame:
    """Write the standard report for the given scenarios, ignoring any missing from the input."""
    return _run_report(spark, data_dir, "standard", scenarios=scenarios)


def report_anonymous_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard report for an export with unnamed columns."""
    return _run_report(spark, data_dir, "standard", table="output_anonymous")


def report_comprehensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine scenarios of the comprehensive study, named by variant and sorted."""
    return _run_report(spark, data_dir, "comprehensive")


def report_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comprehensive report for all scenarios."""
    return _run_report(spark, data_dir, "baseline")


def report_soil_carbon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comprehensive report for the soil-carbon scenarios, under a separate model name."""
    return _run_report(spark, data_dir, "soc")


def report_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard report for each scenario's latest run, to avoid double-counting reruns."""
    return _run_report(
        spark, data_dir, load_profile(spark, "standard", data_dir).for_latest_runs()
    )


def report_custom_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an outlook to 2050 in five-year steps, with gases in kt and fertiliser as totals."""
    outlook_profile = Profile(
        read_rulebook(spark, data_dir),
        model="LANDMODEL_OUTLOOK",
        file_name="LANDMODEL_OUTLOOK",
        years=range(2000, 2051, 5),
        drop_variable=("FRTIN", "FRTON", "FRTIP", "FRTOP"),
        drop_item=("ALL", "ONV", "1.1.AnnualCrp"),
    )
    return _run_report(spark, data_dir, outlook_profile.with_gas_divisor(0.001))


def report_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy report for an eleven-column export, one CSV output per run and scenario."""
    prefix = f"{work_folder(spark, 'legacy-report')}/"
    input_path = table_path(data_dir, "output_legacy")
    return run_legacy_report(spark, input_path, prefix, settings_dir=data_dir)


def report_all_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four current preset reports and return row counts and checksums by scenario."""
    input_path = table_path(data_dir, "output_ag")
    output_dir = work_folder(spark, "reports")
    written = run_all_presets(spark, input_path, output_dir, settings_dir=data_dir)
    reports = [
        assign_constants(read_report(spark, report.path), preset=preset)
        for preset, report in written.items()
    ]
    return (
        union_by_name(*reports)
        .groupBy("preset", "scenario", "model")
        .agg(count("*").alias("report_rows"), magnitude().alias("magnitude"))
    )


def report_from_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard report from CSV exports, quarantining invalid files and lines."""
    output_dir = work_folder(spark, "export-report")
    raw_facts = select_loaded_facts(
        load_exports(read_table(spark, data_dir, "export_lines"), output_dir)
    )
    written = export_report(
        raw_facts, load_profile(spark, "standard", data_dir), output_dir
    )
    return read_report(spark, written.path)


def resume_scenario_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an export halfway, resume it, and return row counts and checksums by scenario."""
    work_dir = work_folder(spark, "scenario-export")
    paths = (
        table_path(data_dir, "output_legacy"),
        f"{work_dir}/outputs/",
        f"{work_dir}/progress",
    )

    def open_export() -> ScenarioExport:
        return open_legacy_export(spark, *paths, settings_dir=data_dir, waves=2)

    initial_export = open_export()
    initial_export.run(max_waves=len(initial_export.unfinished_waves()) // 2)
    resumed_export = open_export()
    resumed_export.run()
    return (
        resumed_export.finished_rows()
        .groupBy("scenario")
        .agg(count("*").alias("row_count"), magnitude().alias("magnitude"))
    )


def sort_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published reports sorted by scenario and return them with line numbers."""
    numbered_rows = ordering.sort_by_scenario(
        read_table(spark, data_dir, "published_reports")
    )
    write_report(
        numbered_rows,
        report_path(work_folder(spark, "sorted"), DEFAULT_MODEL, "sorted"),
    )
    return numbered_rows


def report_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published reports as template CSV and read them back losslessly."""
    path = report_path(work_folder(spark, "published"), DEFAULT_MODEL, "template")
    write_report(read_table(spark, data_dir, "published_reports"), path)
    return read_report(spark, path)


def scenario_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published reports as one CSV output per scenario and read them back unchanged."""
    prefix = f"{work_folder(spark, 'published')}/"
    write_by_scenario(read_table(spark, data_dir, "published_reports"), prefix)
    return read_by_scenario(spark, prefix)


def clean_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the model output once, and store it for downstream jobs."""
    return store_clean_facts(
        spark, table_path(data_dir, "output_ag"), work_folder(spark, "facts")
    )


def merge_export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exports in all three layouts and write them as one table with a common schema."""
    merged = merge_layouts(
        labelled=read_table(spark, data_dir, "output_ag"),
        anonymous=read_table(spark, data_dir, "output_anonymous"),
        legacy=read_table(spark, data_dir, "output_legacy"),
    )
    return write_table(merged, work_folder(spark, "facts"), "merged_exports")


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected layout of each CSV export, or the reason it would be rejected."""
    return check_headers(read_table(spark, data_dir, "export_lines"))


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports into a typed fact table and a quarantine, recording every line's status."""
    loaded = load_exports(
        read_table(spark, data_dir, "export_lines"), work_folder(spark, "load")
    )
    return loaded.drop("line_text", "outcome")


def _run_report(
    spark: SparkSession,
    data_dir: str,
    preset: str | Profile,
    table: str = "output_ag",
    scenarios: tuple[str, ...] = (),
) -> DataFrame:
    input_path = table_path(data_dir, table)
    output_dir = work_folder(spark, "report")
    written = run_report(
        spark, input_path, output_dir, scenarios, preset=preset, settings_dir=data_dir
    )
    return read_report(spark, written.path)
