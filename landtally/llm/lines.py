"""Split documents into hashed lines, and rebuild them with selected lines removed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from landtally.llm.documents import (
    NON_SPACE,
    SPACE,
    document_key,
    scratch_name,
    normalised_text,
)
from landtally.llm.tables import materialize


def extract_line_occurrences(
    documents: DataFrame,
    site: str,
    normalise: Callable[[Column], Column] = lambda line: line,
) -> DataFrame:
    """Materialize one row per non-blank line, compact enough to shuffle instead of the text.

    The columns are ``document``, ``site``, ``position``, ``words`` and ``line``. ``line`` is a
    128-bit hash of the line's words, joined by single spaces and passed through ``normalise``.
    """
    keyed = documents.select(
        document_key(_site_name(site)).alias("document"),
        _site_name(site),
        normalised_text(),
    )
    lines = (
        keyed.select("document", "site", posexplode(split("text", "\n")))
        .where(col("col").rlike(NON_SPACE))
        .withColumn("spaced", _collapse_whitespace(col("col")))
    )
    occurrences = lines.select(
        "document",
        "site",
        col("pos").alias("position"),
        (_count_spaces(col("spaced")) + 1).alias("words"),
        unhex(md5(normalise(col("spaced")))).alias("line"),
    )
    return materialize(occurrences, "lines")


def remove_lines(documents: DataFrame, site: str, occurrences: DataFrame) -> DataFrame:
    """Remove the given :func:`extract_line_occurrences` rows from their documents' ``text``.

    Adds ``removed_lines`` and ``removed_words``. Texts with nothing to remove, including nulls,
    are unchanged. The remaining lines are preserved byte for byte, in their original order.
    """
    key_col = scratch_name("key")
    removed_col = scratch_name("cut")
    removals = occurrences.groupBy(col("document").alias(key_col)).agg(
        collect_set(struct("position", "words")).alias(removed_col)
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(
            sequence(lit(0), size(lines) - 1), col(removed_col)["position"]
        )
        return array_join(transform(remaining, lambda index: lines[index]), "\n")

    # Pass the split lines as a lambda argument so they are evaluated once. A filter would inline
    # a regular column and repeat the split for every line.
    wrapped_lines = when(isnotnull(removed_col), array(split(normalised_text(), "\n")))
    cleaned_text = transform(wrapped_lines, join_remaining_lines)[0]
    zero = lit(0).cast("long")
    removed_words = aggregate(col(removed_col)["words"], zero, lambda acc, x: acc + x)
    return (
        documents.withColumn(key_col, document_key(_site_name(site)))
        .join(removals, key_col, "left")
        .withColumns(
            {
                "text": coalesce(cleaned_text, col("text")),
                "removed_lines": coalesce(array_size(removed_col), zero),
                "removed_words": coalesce(removed_words, zero),
            }
        )
        .drop(key_col, removed_col)
    )


def _site_name(site: str) -> Column:
    return coalesce(col(site).cast("string"), lit("")).alias("site")


def _collapse_whitespace(line: Column) -> Column:
    # A single space is by far the most common separator, so the pattern avoids matching it.
    return trim(regexp_replace(line, rf"{SPACE}{{2,}}|[\x09-\x0D]", " "))


def _count_spaces(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(" ")))
