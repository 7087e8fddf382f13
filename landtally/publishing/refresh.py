"""Incremental refresh of a stored report."""

from pyspark.sql import DataFrame

from landtally.functions.labels import scenario_label, trim
from landtally.operators.columns import assign_constants
from landtally.operators.joins import broadcast_if_measured_small, null_safe_join
from landtally.operators.template import distinct_scenarios
from landtally.plans.profiles import Profile
from landtally.plans.report import build_report
from landtally.publishing.deliveries import apply_deliveries
from landtally.publishing.report_store import ReportStore
from landtally.storage.workspace import checkpoint


def refresh_report(
    store: ReportStore, raw: DataFrame, deliveries: DataFrame, profile: Profile
) -> DataFrame:
    """Recompute the scenarios affected by ``deliveries`` and return a per-scenario change summary.

    ``store`` must hold the report built from ``raw`` with ``profile``, and ``deliveries`` must hold
    every delivery not included in ``raw``. Scenarios are selected by reported name, because
    differently spelled labels can map to the same name and must then be recomputed together.
    """
    conversion = profile.conversion
    scenario_name = scenario_label(
        [trim(part, conversion.padding) for part in conversion.label_parts]
    )
    affected_scenarios = checkpoint(
        distinct_scenarios(deliveries.withColumn("scenario", scenario_name))
    )
    labelled_df = raw.withColumn("scenario", scenario_name)
    lookup_df = broadcast_if_measured_small(affected_scenarios)
    affected_facts = null_safe_join(
        labelled_df, lookup_df, ["scenario"], "left_semi"
    ).drop("scenario")
    # build_report reads its input twice, so checkpoint to avoid recomputing the merge.
    report = build_report(
        checkpoint(apply_deliveries(affected_facts, deliveries)), profile
    )
    return store.replace_scenarios(
        report, assign_constants(affected_scenarios, model=profile.model)
    )
