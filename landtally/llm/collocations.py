"""Collocation extraction: rank each language's frequent phrases by word association strength."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    call_function,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from landtally.llm.phrases import MiningPlan, mine_frequent_phrases
from landtally.llm.tables import join_lookup

_SCORE_SCALE = 1_000_000


def find_collocations(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    covered_percent: int = 50,
    top: int = 2000,
    plan: MiningPlan = MiningPlan(),
) -> DataFrame:
    """Return the ``top`` collocations for each ``lang``, with ``rank`` starting at 1.

    Candidates are the phrases of two to ``max_words`` words found by
    :func:`~landtally.llm.phrases.mine_frequent_phrases`. If a ``phrase`` with count ``a`` is split
    into two parts with counts ``l`` and ``r``, the split scores ``1,000,000 * a * a // (l * r)`` in
    exact arithmetic, which is one million if the parts only occur together. The phrase's ``score``
    is the minimum over its splits, with ties going to the first split. A candidate is dropped if a
    longer candidate containing it accounts for at least ``covered_percent`` of its occurrences.
    ``n`` is the total word count of the language.

    Score ties are broken by descending frequency, then by byte order. A null ``lang`` is treated as
    ``und``, null and empty texts have no words, long texts are not truncated and duplicate rows are
    each counted. Other columns are ignored, and empty input gives an empty result.
    """
    if max_words < 2:
        raise ValueError("A collocation has at least two words")
    phrases = mine_frequent_phrases(documents, min_count, max_words, plan)
    candidates = phrases.where(col("words") > 1).withColumnRenamed("count", "a")
    candidate_stats = _lookup_split_counts(candidates, phrases).unionByName(
        _compute_subphrase_coverage(candidates), allowMissingColumns=True
    )

    def score_split(position: int) -> Column:
        left, right = (
            F.max(when(col("cut") == x, col("count"))) for x in (position, -position)
        )
        numerator = _to_decimal(F.max("a")) * _to_decimal(F.max("a")) * _SCORE_SCALE
        score = call_function("div", numerator, _to_decimal(left) * _to_decimal(right))
        fields = {"score": score, "cut": lit(position), "l": left, "r": right}
        return when(
            left.isNotNull(), struct(*(x.alias(name) for name, x in fields.items()))
        )

    weakest_split = array_min(array(*map(score_split, range(1, max_words))))
    scored = (
        candidate_stats.groupBy("lang", "phrase")
        .agg(
            F.max("a").alias("a"),
            weakest_split.alias("cut"),
            F.max("covered").alias("covered"),
        )
        .where(isnull("covered") | (100 * col("covered") < covered_percent * col("a")))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    word_totals = phrases.where(col("words") == 0).select(
        "lang", col("count").alias("n")
    )
    ranked = _top_n_per_language(scored, top, phrases.count()).join(word_totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19, 0)")


def _lookup_split_counts(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Look up the ``count`` of the left (``cut``) and right (``-cut``) part of each candidate split.

    A part occurs at least as often as the full phrase, so it is always among the frequent phrases.
    """
    split, n_words = col("cut"), col("words")
    splits = explode(array_remove(sequence(1 - n_words, n_words - 1), 0))
    signed_word_count = when(split > 0, split).otherwise(-split - n_words)
    part = call_function("substring_index", col("phrase"), lit(" "), signed_word_count)
    parts = candidates.withColumn("cut", splits).withColumn("part", part)
    lookup = phrases.where(n_words > 0).select(
        "lang", col("phrase").alias("part"), "count"
    )
    return join_lookup(parts, lookup, ["lang", "part"], "count").drop("part", "words")


def _compute_subphrase_coverage(candidates: DataFrame) -> DataFrame:
    """Return each candidate without its first or last word, with its own count as ``covered``.

    One-word extensions are sufficient, because longer extensions never cover more occurrences.
    """
    phrase = col("phrase")
    sub_length = col("words") - 1
    subphrases = [
        call_function("substring_index", phrase, lit(" "), n)
        for n in (sub_length, -sub_length)
    ]
    return candidates.where(sub_length > 1).select(
        "lang", explode(array(*subphrases)).alias("phrase"), col("a").alias("covered")
    )


def _top_n_per_language(scored: DataFrame, top: int, n_rows: int) -> DataFrame:
    """Select the top rows per language, ranking hash buckets first so no task ranks a whole language."""

    def take_top(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = df.withColumn("rank", row_number().over(window).cast("long"))
        return ranked.where(col("rank") <= top)

    n_buckets = math.isqrt(n_rows // max(top, 1)) + 1
    return take_top(
        take_top(scored, "lang", pmod(xxhash64("phrase"), n_buckets)), "lang"
    )
