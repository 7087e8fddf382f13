"""Coverage checks: which facts match a rule, and which rules match facts.

A rule match depends only on variable, unit and item. Facts are therefore pre-aggregated by run
and those three codes, and only the counts are joined to the rules.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from landtally.errors import SettingsError
from landtally.operators.filters import in_years, is_excluded
from landtally.operators.rules import Rulebook, join_rules, is_rule_match
from landtally.plans.profiles import Profile
from landtally.storage.sizes import estimated_bytes

_FACT_GROUP_KEY = ("allrun", "var_id", "var_unit", "item_ag")
_MAX_RULE_LIST_BYTES = 2 << 20


def unmatched_facts(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count the facts that match no rule, and their distinct runs, by variable, unit and reason.

    The reason is the first of ``variable``, ``item`` and ``unit`` at which every rule fails.
    """
    is_known_variable = col("rule_id").isNotNull()
    match_flags_df = (
        join_rules(facts.groupBy(*_FACT_GROUP_KEY).count(), rulebook, "left")
        .groupBy(*_FACT_GROUP_KEY, "count")
        .agg(
            bool_or(is_known_variable).alias("known_variable"),
            bool_or(is_known_variable & col("item_fits")).alias("known_item"),
            bool_or(is_rule_match()).alias("matched"),
        )
    )
    reason = when(col("known_item"), "unit").when(col("known_variable"), "item")
    return (
        match_flags_df.where(~col("matched"))
        .groupBy("var_id", "var_unit", reason.otherwise("variable").alias("reason"))
        .agg(F.sum("count").alias("fact_rows"), count_distinct("allrun").alias("runs"))
    )


def fact_fate_ledger(facts: DataFrame, profile: Profile) -> DataFrame:
    """Count each run's facts by outcome: the first step that drops them, or ``reported``.

    A fact that matches two rules is counted once, so the outcomes sum to ``fact_rows``.
    """
    is_report_year = in_years(facts, profile.years)
    fact_counts_df = facts.groupBy(*_FACT_GROUP_KEY).agg(
        F.count("*").alias("facts"),
        count_if(is_report_year).alias("on_year"),
        count_if(is_report_year & ~is_excluded(anyregion=profile.drop_region)).alias(
            "in_region"
        ),
    )
    is_dropped = is_excluded(dst_item=profile.drop_item, dst_var=profile.drop_variable)
    match_flags_df = (
        join_rules(fact_counts_df, profile.rulebook, "left")
        .groupBy(*fact_counts_df.columns)
        .agg(
            bool_or(is_rule_match()).alias("matched"),
            bool_or(is_rule_match() & ~is_dropped).alias("kept"),
        )
    )
    is_matched = col("matched")
    is_kept = col("kept")
    outcome_counts = {
        "unmatched": when(~is_matched, col("facts")),
        "off_year": when(is_matched, col("facts") - col("on_year")),
        "dropped_region": when(is_matched, col("on_year") - col("in_region")),
        "dropped_code": when(is_matched & ~is_kept, col("in_region")),
        "reported": when(is_kept, col("in_region")),
    }
    return match_flags_df.groupBy("allrun").agg(
        F.sum("facts").alias("fact_rows"),
        *(
            F.sum(count.otherwise(0)).alias(outcome)
            for outcome, count in outcome_counts.items()
        ),
    )


def rule_coverage(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count the matching facts, null values and null units for every run and rule.

    Each run's counts are collected into a map with at most one entry per rule. The full rule
    list is then exploded and looked up in that map, so rules with no matches get zero counts.
    """
    if estimated_bytes(rulebook.rules) > _MAX_RULE_LIST_BYTES:
        raise SettingsError(
            "There are too many rules to list all of them for every run"
        )
    fact_counts_df = facts.groupBy(*_FACT_GROUP_KEY).agg(
        F.count("*").alias("facts"), count_if(isnull("value")).alias("null_values")
    )
    metrics = {
        "fact_rows": F.sum("facts"),
        "null_values": F.sum("null_values"),
        "null_units": F.sum(when(isnull("dst_unit"), col("facts"))),
    }
    map_entry = when(
        isnotnull("matched_rule"), struct("matched_rule", struct(*metrics))
    )
    run_metrics_df = (
        join_rules(fact_counts_df, rulebook, "left")
        .groupBy("allrun", when(is_rule_match(), col("rule_id")).alias("matched_rule"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("allrun")
        .agg(map_from_entries(collect_list(map_entry)).alias("tallies"))
    )
    rule_list_df = rulebook.rules.agg(
        collect_list(struct("rule_id", "rule_name", "dst_var"))
    )
    rule_metrics = try_element_at("tallies", "rule_id")
    return (
        run_metrics_df.withColumn("rules", rule_list_df.scalar())
        .select("allrun", inline("rules"), "tallies")
        .withColumns({name: coalesce(rule_metrics[name], lit(0)) for name in metrics})
        .drop("tallies")
    )
