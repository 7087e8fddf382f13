"""Remove boilerplate, defined as lines that appear on many distinct sites.

Distinct sites per line are estimated with HyperLogLog sketches, built per task and merged in an
aggregation, so even the most common line costs at most one sketch per task. Only lines whose
estimate is too close to the threshold to classify are recounted exactly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    xxhash64,
)

from landtally.llm.lines import extract_line_occurrences, remove_lines
from landtally.llm.tables import join_lookup, materialize

_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = 5,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove all occurrences of lines that appear on at least ``min_sites`` distinct sites.

    Returns every input row with the cleaned ``text``, ``removed_lines`` and ``removed_words``,
    overwriting input columns of the same names. Lines are compared after whitespace normalisation.
    Blank lines are never removed, null and empty texts are unchanged, and a text containing only
    boilerplate becomes empty. Documents with a null or empty ``site`` column count as a single site.
    Duplicates within a site, including duplicate rows, do not increase a line's site count.
    """
    occurrences = extract_line_occurrences(documents, site)
    boilerplate = find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    return remove_lines(
        documents, site, join_lookup(occurrences, boilerplate, ["line"], "uses")
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Find the lines that appear on at least ``min_sites`` distinct sites.

    Returns the columns ``line``, ``uses``, ``sites`` and ``is_exact``. Each sketch has
    ``2 ** sketch_bits`` registers; with fewer registers, more lines need an exact recount.
    """
    margin = max(1.0, _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    sketch = hll_sketch_agg(xxhash64("site"), sketch_bits)
    estimates = occurrences.groupBy("line").agg(
        count("*").alias("uses"), hll_sketch_estimate(sketch).alias("sites")
    )
    candidates = materialize(
        estimates.where(col("sites") >= min_sites - margin), "line-spread"
    )

    is_above_margin = col("sites") > min_sites + margin
    confirmed = candidates.where(is_above_margin).withColumn("is_exact", lit(False))
    recounted = (
        join_lookup(occurrences, candidates.where(~is_above_margin), ["line"], "uses")
        .groupBy("line", "uses")
        .agg(count_distinct("site").alias("sites"), lit(True).alias("is_exact"))
        .where(col("sites") >= min_sites)
    )
    return materialize(confirmed.unionByName(recounted), "boilerplate")
