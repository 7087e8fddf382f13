"""Apply table-driven reporting rules to cleaned facts.

A single join applies all rules. Rules are independent: a fact that matches two rules yields two
rows, and no rule reads the output of another.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from landtally.functions.numbers import rescale, strict_sum
from landtally.operators.joins import broadcast_if_small
from landtally.schema import FACT_KEY


@dataclass(frozen=True)
class Rulebook:
    """The ``report_rules`` and ``unit_maps`` tables. See the README for their schemas."""

    rules: DataFrame
    unit_maps: DataFrame

    def where(self, condition: Column) -> "Rulebook":
        """Return the rules that satisfy ``condition``."""
        return Rulebook(self.rules.where(condition), self.unit_maps)

    def named(self, *names: str) -> "Rulebook":
        """Return the rules with one of the given names."""
        return self.where(col("rule_name").isin(*names))

    def summed(self) -> "Rulebook":
        """Return the rules whose rows are aggregated into totals."""
        return self.where(col("summed"))

    def unsummed(self) -> "Rulebook":
        """Return the rules that report each fact without aggregation."""
        return self.where(~col("summed"))

    def with_divisor(self, rule_name: str, divisor: float) -> "Rulebook":
        """Return a copy with the divisor overridden for the rules named ``rule_name``."""
        updated = when(col("rule_name") == rule_name, float(divisor)).otherwise(
            col("divisor")
        )
        return Rulebook(self.rules.withColumn("divisor", updated), self.unit_maps)


def join_rules(facts: DataFrame, rulebook: Rulebook, how: str = "inner") -> DataFrame:
    """Join each fact to the rules for its variable, and flag item and unit matches.

    Adds the rule's columns, the flags ``item_fits`` and ``unit_fits``, and the rule's output
    codes as ``dst_var``, ``dst_item`` and ``dst_unit``. With ``how="left"``, facts whose variable
    has no rule are kept with a null ``rule_id``.
    """
    unit_maps = broadcast_if_small(rulebook.unit_maps).withColumnRenamed(
        "src_unit", "var_unit"
    )
    joined = facts.join(
        broadcast_if_small(rulebook.rules), col("var_id") == col("src_var"), how
    ).join(unit_maps, ["unit_map", "var_unit"], "left")
    keeps_unit = col("unit_map").isNull()
    return joined.withColumns(
        {
            "item_fits": col("src_item").isNull() | (col("src_item") == col("item_ag")),
            "unit_fits": col("any_unit") | col("dst_unit").isNotNull(),
            "dst_item": coalesce("dst_item", "item_ag"),
            "dst_unit": when(keeps_unit, col("var_unit")).otherwise(col("dst_unit")),
        }
    )


def is_rule_match() -> Column:
    """Test whether a row from :func:`join_rules` matches on both item and unit. Never null."""
    return coalesce(col("item_fits") & col("unit_fits"), lit(False))


def recode_facts(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return one recoded row per fact and matching rule, adding ``rule_id`` and ``rule_name``."""
    recoded_cols = {
        "var_id": col("dst_var"),
        "var_unit": col("dst_unit"),
        "item_ag": col("dst_item"),
        "value": rescale(col("value"), col("divisor")),
    }
    matches = join_rules(facts, rulebook).where(col("item_fits") & col("unit_fits"))
    return matches.withColumns(recoded_cols).select(
        "rule_id", "rule_name", *facts.columns
    )


def sum_recoded(recoded: DataFrame, keys: Sequence[str] = FACT_KEY) -> DataFrame:
    """Sum recoded rows by rule name and key, with the row count in ``source_rows``."""
    return recoded.groupBy("rule_name", *keys).agg(
        strict_sum().alias("value"), count("*").alias("source_rows")
    )


def apply_rules(
    facts: DataFrame, rulebook: Rulebook, keys: Sequence[str] = FACT_KEY
) -> DataFrame:
    """Apply all rules to ``facts`` and return the union of recoded facts and totals.

    Totals aggregate over any dimension not in ``keys``, by default the run. Only rows that feed a
    total are shuffled; all other rows stay in their input partition and are not deduplicated.
    """
    unsummed_df = recode_facts(facts, rulebook.unsummed()).select(
        "rule_name", *keys, "value", lit(1).cast("long").alias("source_rows")
    )
    return unsummed_df.unionByName(
        sum_recoded(recode_facts(facts, rulebook.summed()), keys)
    )
