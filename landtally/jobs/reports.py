"""Report jobs that convert model output into dated CSV reports."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from landtally.errors import SettingsError
from landtally.jobs.loading import is_stored_trimmed
from landtally.operators.columns import assign_constants
from landtally.operators.filters import is_selected_scenario
from landtally.operators.ordering import sort_balanced, with_position
from landtally.operators.template import distinct_scenarios
from landtally.plans.profiles import (
    CURRENT_PRESETS,
    Profile,
    load_profile,
    load_profiles,
)
from landtally.plans.report import (
    mask_filtered_rows,
    build_report,
    convert_to_template,
    filter_report,
    is_reportable,
    prefilter_by_variant,
    build_report_with_placeholders,
    scenario_counts,
)
from landtally.sinks.report_csv import report_path, write_report
from landtally.sinks.scenario_csv import write_by_scenario
from landtally.sinks.tables import write_table
from landtally.sources.layouts import bind_legacy_columns
from landtally.sources.model_output import read_raw_facts, scanning
from landtally.storage.workspace import work_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WrittenReport:
    """A report's path and, if sorted by scenario, the count of scenarios passing that filter."""

    path: str
    scenarios: int | None = None


def run_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    scenarios: Sequence[str] = (),
    *,
    preset: str | Profile = "standard",
    settings_dir: str | None = None,
    job_date: date | None = None,
) -> WrittenReport:
    """Convert a labelled or anonymous export and write its report to ``output_dir``.

    ``preset`` is a preset name or a custom profile; ``scenarios`` overrides its scenario list.
    Rerunning for the same date overwrites the report.
    """
    raw_df = read_raw_facts(spark, input_path)
    profile = (
        preset
        if isinstance(preset, Profile)
        else load_profile(spark, preset, settings_dir)
    )
    profile = _skip_redundant_trim(profile.for_scenarios(scenarios), raw_df)
    with scanning():
        return export_report(raw_df, profile, output_dir, job_date)


def run_all_presets(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    settings_dir: str | None = None,
    job_date: date | None = None,
) -> dict[str, WrittenReport]:
    """Convert a labelled or anonymous export and write a report for each current preset."""
    raw_df = read_raw_facts(spark, input_path)
    presets = load_profiles(spark, CURRENT_PRESETS, settings_dir)
    profiles = {
        name: _skip_redundant_trim(profile, raw_df) for name, profile in presets.items()
    }
    with scanning():
        return export_reports(raw_df, profiles, output_dir, job_date)


def run_legacy_report(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    *,
    settings_dir: str | None = None,
) -> DataFrame:
    """Convert an eleven-column export, write one CSV output per scenario and return the rows.

    If all of a scenario's rows are filtered out, a header-only CSV overwrites any earlier output.
    The converted data is materialized once and reused for the output rows, the scenario list and
    the returned DataFrame.
    """
    converted_df = legacy_report(spark, input_path, settings_dir)
    with scanning():
        staged_df = write_table(converted_df, work_folder(spark, "legacy"), "report")
    report_df = staged_df.where("is_row").drop("is_row")
    write_result = write_by_scenario(
        report_df, output_prefix, distinct_scenarios(staged_df)
    )
    log.info("Wrote %d scenario(s) under %s", write_result.outputs, output_prefix)
    return report_df


def legacy_report(
    spark: SparkSession, input_path: str, settings_dir: str | None = None
) -> DataFrame:
    """Build the legacy report from an eleven-column export, with placeholders for filtered rows."""
    raw_df = read_raw_facts(spark, input_path, bind_legacy_columns)
    return build_report_with_placeholders(
        raw_df, load_profile(spark, "legacy", settings_dir)
    )


def export_report(
    raw_df: DataFrame, profile: Profile, output_dir: str, job_date: date | None = None
) -> WrittenReport:
    """Build and write a report from raw facts for a single profile."""
    return export_reports(raw_df, {"only": profile}, output_dir, job_date)["only"]


def export_reports(
    raw_df: DataFrame,
    profiles: Mapping[str, Profile],
    output_dir: str,
    job_date: date | None = None,
) -> dict[str, WrittenReport]:
    """Write one report per profile, with the same output as exporting each separately."""
    job_date = job_date or date.today()
    paths = {
        name: report_path(output_dir, profile.file_name, profile.file_suffix, job_date)
        for name, profile in profiles.items()
    }
    if len(set(paths.values())) < len(paths):
        raise SettingsError(f"Two of these reports would overwrite each other: {paths}")

    written_reports = {}
    profile_groups = defaultdict(dict)
    for name, profile in profiles.items():
        if profile.sorted_by_scenario:
            profile_groups[profile.conversion, profile.rulebook][name] = profile
        else:
            written_reports[name] = _write(build_report(raw_df, profile), paths[name])
    for profile_group in profile_groups.values():
        written_reports |= _export_sorted(raw_df, profile_group, paths)
    return written_reports


def _skip_redundant_trim(profile: Profile, raw_df: DataFrame) -> Profile:
    """Disable trimming if the stored labels are already trimmed, as it blocks filter pushdown."""
    if not is_stored_trimmed(raw_df, profile.conversion.padding):
        return profile
    return replace(profile, conversion=replace(profile.conversion, padding=""))


def _export_sorted(
    raw_df: DataFrame, profile_group: Mapping[str, Profile], paths: Mapping[str, str]
) -> dict[str, WrittenReport]:
    """Write sorted reports that differ only in their names and filters.

    Computing the range partition bounds and sorting each scan the data, so the rows needed by any
    of the reports are converted and materialized once. Scenarios are counted as they were before
    the year and drop filters, using the placeholder rows those filters leave.
    """
    profiles = list(profile_group.values())
    converted_df = convert_to_template(
        prefilter_by_variant(raw_df, profiles), profiles[0]
    ).drop("model")
    scenario_filters = [
        is_selected_scenario(profile.keep_scenario) for profile in profiles
    ]
    report_filters = (
        is_selected & is_reportable(converted_df, p)
        for is_selected, p in zip(scenario_filters, profiles)
    )
    staged_df = with_position(
        mask_filtered_rows(
            converted_df.where(reduce(or_, scenario_filters)),
            reduce(or_, report_filters),
        )
    )
    counts_df = scenario_counts(distinct_scenarios(staged_df), profile_group)
    counts_by_preset = {row.preset: row.scenarios for row in counts_df.collect()}
    staged_df = staged_df.where("is_row").drop("is_row")
    written_reports = {}
    for name, profile in profile_group.items():
        sorted_df = sort_balanced(filter_report(staged_df, profile), ["scenario"])
        report_df = assign_constants(sorted_df, model=profile.model)
        written_reports[name] = _write(report_df, paths[name], counts_by_preset[name])
    return written_reports


def _write(
    report_df: DataFrame, path: str, scenarios: int | None = None
) -> WrittenReport:
    if scenarios is not None:
        log.info("%d scenario(s) pass the scenario filter", scenarios)
    write_report(report_df, path)
    log.info("Wrote %s", path)
    return WrittenReport(path, scenarios)
