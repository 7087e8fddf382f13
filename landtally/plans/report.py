"""Build a report from raw facts: clean, apply the rules, label the scenarios, filter.

The steps are written in that order, and Catalyst pushes the filters down below the rule join and
the aggregation. The optimized plan scans the facts twice and shuffles only rows that feed totals.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from landtally.functions.labels import MISSING_LABEL, is_listed
from landtally.operators.cleaning import clean_facts, clean_legacy_facts
from landtally.operators.filters import (
    count_distinct_codes,
    filter_scenarios,
    in_years,
    is_excluded,
)
from landtally.operators.joins import null_safe_join, materialize_lookup
from landtally.operators.rules import Rulebook, apply_rules, recode_facts
from landtally.operators.template import distinct_scenarios, to_template
from landtally.plans.profiles import Profile
from landtally.schema import FACT_KEY, RUN_FACT_KEY, SCENARIO_PARTS


def build_report(raw_df: DataFrame, profile: Profile) -> DataFrame:
    """Build the report for a profile from raw facts. Duplicate keys are preserved."""
    return filter_report(convert_to_template(raw_df, profile), profile)


def convert_to_template(raw_df: DataFrame, profile: Profile) -> DataFrame:
    """Convert raw facts to unfiltered template rows using the profile's rules.

    Scenarios are labelled after aggregation, so two that share a name keep separate totals.
    """
    keys = RUN_FACT_KEY if "allrun" in profile.conversion.label_parts else FACT_KEY
    df = apply_rules(_prepare_facts(raw_df, profile), _select_rulebook(profile), keys)
    return to_template(df, profile.model, profile.conversion.label_parts)


def is_reportable(df: DataFrame, profile: Profile) -> Column:
    """Test whether a template row passes the profile's year filter and drop lists."""
    return in_years(df, profile.years) & ~is_excluded(
        item=profile.drop_item,
        region=profile.drop_region,
        variable=profile.drop_variable,
    )


def filter_report(df: DataFrame, profile: Profile) -> DataFrame:
    """Apply the profile's scenario, year and drop-list filters to template rows."""
    filtered = filter_scenarios(df, profile.keep_scenario).where(
        is_reportable(df, profile)
    )
    return filtered.withColumn("year", col("year").try_cast("int"))


def build_report_with_placeholders(raw_df: DataFrame, profile: Profile) -> DataFrame:
    """Like :func:`build_report`, with placeholders for rows excluded by year or drop list."""
    df = filter_scenarios(convert_to_template(raw_df, profile), profile.keep_scenario)
    masked = mask_filtered_rows(df, is_reportable(df, profile))
    return masked.withColumn("year", col("year").try_cast("int"))


def mask_filtered_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Mask the template rows that fail ``condition``, preserving their scenario names.

    A masked row becomes a placeholder: every column but the scenario is null, and the new column
    ``is_row`` is false. Placeholders take negligible storage and avoid the extra scan of the
    facts that :func:`available_scenarios` requires.
    """
    masked_cols = {name: when(col("is_row"), col(name)) for name in df.columns}
    del masked_cols["scenario"]
    return df.withColumn("is_row", condition).withColumns(masked_cols)


def keep_latest_runs(facts: DataFrame) -> DataFrame:
    """Keep the facts of each scenario's latest run: the maximum run label, with null lowest."""
    runs = facts.select(*SCENARIO_PARTS, "allrun").distinct()
    latest_runs = runs.groupBy(*SCENARIO_PARTS).agg(F.max("allrun").alias("allrun"))
    return null_safe_join(
        facts, materialize_lookup(latest_runs), runs.columns, "left_semi"
    )


def available_scenarios(raw_df: DataFrame, profile: Profile) -> DataFrame:
    """Return the names of the scenarios with at least one fact that matches a rule."""
    matched = recode_facts(_prepare_facts(raw_df, profile), _select_rulebook(profile))
    return distinct_scenarios(
        to_template(matched, profile.model, profile.conversion.label_parts)
    )


def prefilter_by_variant(raw_df: DataFrame, profiles: Collection[Profile]) -> DataFrame:
    """Drop facts that no profile reports, using a predicate that Spark pushes down to the scan.

    Every profile must list its scenarios explicitly and name them by the untrimmed ``allscen3``
    label. Otherwise the input is returned unchanged and left to the regular scenario filter.
    """
    variants = set()
    for profile in profiles:
        conversion = profile.conversion
        scenarios = profile.keep_scenario
        uses_raw_label = (
            conversion.label_parts == ("allscen3",) and not conversion.padding
        )
        if not uses_raw_label or isinstance(scenarios, DataFrame) or not scenarios:
            return raw_df
        variants.update(scenarios)
    predicate = col("allscen3").isin(sorted(variants))
    return raw_df.where(
        predicate | isnull("allscen3") if MISSING_LABEL in variants else predicate
    )


def scenario_counts(
    available_df: DataFrame, profiles: Mapping[str, Profile]
) -> DataFrame:
    """Count the requested, exported and missing scenarios for each preset."""
    preset_counts = []
    for preset, profile in profiles.items():
        requested = count_distinct_codes(profile.keep_scenario)
        found = count_if(is_listed(col("scenario"), profile.keep_scenario))
        preset_counts.append(
            struct(
                lit(preset).alias("preset"),
                lit(requested).cast("long").alias("requested"),
                (found if requested else count("*")).alias("scenarios"),
                (requested - found).alias("absent"),
            )
        )
    return available_df.agg(array(*preset_counts).alias("tallies")).select(
        inline("tallies")
    )


def scenario_inventory(raw_df: DataFrame, profile: Profile) -> DataFrame:
    """Count each scenario's rule output rows, before and after the year and drop-list filters."""
    df = convert_to_template(raw_df, profile)
    return df.groupBy("scenario").agg(
        count("*").alias("rule_rows"),
        count_if(is_reportable(df, profile)).alias("report_rows"),
    )


def _prepare_facts(raw_df: DataFrame, profile: Profile) -> DataFrame:
    conversion = profile.conversion
    facts = (
        clean_legacy_facts(raw_df)
        if conversion.legacy
        else clean_facts(raw_df, conversion.padding)
    )
    return keep_latest_runs(facts) if conversion.latest_runs_only else facts


def _select_rulebook(profile: Profile) -> Rulebook:
    rulebook = profile.rulebook
    return rulebook.where(col("in_legacy")) if profile.conversion.legacy else rulebook
