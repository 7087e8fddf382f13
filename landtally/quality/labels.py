"""Detect inconsistent label spellings and scenario name collisions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    translate,
    when,
)

from landtally.functions.labels import ASCII_SPACE, UNICODE_SPACE, scenario_label, trim
from landtally.operators.joins import null_safe_join
from landtally.plans.profiles import COMPREHENSIVE, STANDARD
from landtally.schema import DIMENSIONS, SCENARIO_PARTS
from landtally.storage.workspace import checkpoint

_LABEL_STYLES = {"joined": STANDARD, "variant": COMPREHENSIVE}


def label_spellings(raw: DataFrame) -> DataFrame:
    """Return raw labels that differ from a more frequent spelling only in padding or ASCII case.

    ``repair`` is the least aggressive trim that makes the two equal, or ``manual`` if none does.
    """
    spelling = col("spelling")
    normalised = translate(
        trim("spelling", UNICODE_SPACE), ascii_uppercase, ascii_lowercase
    )
    spellings_df = checkpoint(
        raw.unpivot([], ["allrun", *DIMENSIONS], "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("fact_rows"))
        .withColumn("folded", normalised)
    )
    keys = ["column_name", "folded"]
    most_frequent = min_by(spelling, struct(-col("fact_rows"), spelling))
    canonical_df = spellings_df.groupBy(*keys).agg(most_frequent.alias("usual"))

    def equal_after_trim(padding: str) -> Column:
        return trim("spelling", padding) == trim("usual", padding)

    repair = (
        when(equal_after_trim(ASCII_SPACE), "ascii_trim")
        .when(equal_after_trim(UNICODE_SPACE), "unicode_trim")
        .otherwise("manual")
    )
    return (
        null_safe_join(spellings_df, canonical_df, keys)
        .where(spelling != col("usual"))
        .select("column_name", "spelling", "usual", "fact_rows", repair.alias("repair"))
    )


def scenario_label_collisions(raw: DataFrame) -> DataFrame:
    """Return the scenario label triples that map to the same name, for each naming style."""
    style_structs = [
        struct(
            lit(style).alias("style"),
            *(trim(part, conversion.padding).alias(part) for part in SCENARIO_PARTS),
        )
        for style, conversion in _LABEL_STYLES.items()
    ]
    scenario_names = [
        when(col("style") == style, scenario_label(conversion.label_parts))
        for style, conversion in _LABEL_STYLES.items()
    ]
    triples_df = checkpoint(
        raw.groupBy(*SCENARIO_PARTS)
        .count()
        .select(inline(array(*style_structs)), "count")
        .groupBy("style", *SCENARIO_PARTS)
        .agg(F.sum("count").alias("fact_rows"))
        .withColumn("scenario", coalesce(*scenario_names))
    )
    keys = ["style", "scenario"]
    collisions_df = (
        triples_df.groupBy(*keys)
        .agg(count("*").alias("triples"))
        .where(col("triples") > 1)
    )
    return null_safe_join(triples_df, collisions_df, keys).select(
        "style", *SCENARIO_PARTS, "scenario", "triples", "fact_rows"
    )
