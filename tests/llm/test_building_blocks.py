import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from landtally.llm import arrays, tables
from landtally.llm.documents import normalised_text
from landtally.session import session_settings
from tests.llm.corpus import words_of
from tests.support import assert_same_rows, get_final_plan

TEXTS = st.lists(st.text(" \t\n\v\f\r\x00\x1c\xa0abé😀", max_size=30), max_size=8)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = arrays.split_words(pa.array(["skipped", *texts])[1:])
    expected = [
        (row_index, word)
        for row_index, text in enumerate(texts)
        for word in words_of(text)
    ]
    assert list(zip(words.owners, words.values.to_pylist())) == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]


@given(TEXTS)
def test_hashes_match_only_for_equal_strings(texts):
    duplicated_texts = texts + texts[::-1]
    hashes = arrays.hash_strings(pa.array(["skipped", *duplicated_texts])[1:]).tolist()
    assert (
        len(set(zip(duplicated_texts, hashes))) == len(set(hashes)) == len(set(texts))
    )


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic input with deliberately invalid UTF-8.
    df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert df.select(normalised_text().cast("binary")).first()[0] == "a�b".encode()


def test_join_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 10)
    skewed_key = when(col("id") % 3 > 0, col("id")).otherwise(0)
    df = spark.range(9000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = df.where("key != 1").groupBy("key").count()
    unoptimised_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, unoptimised_conf):
        joined_df = tables.join_lookup(df, lookup_df, ["key"], "count")
        result_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(result_pdf["id"]) == [0, *range(2, 9000)]
    assert result_pdf["task"].value_counts().max() < 1000


def test_non_skewed_keys_of_large_lookup_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 10)
    df = tables.materialize(
        spark.range(300).withColumn("key", greatest("id", lit(200))), "rows"
    )
    lookup_df = tables.materialize(df.groupBy("key").count(), "lookup")
    joined_df = tables.join_lookup(df, lookup_df, ["key"], "count")
    assert "SortMergeJoin" in get_final_plan(joined_df)
    expected = [(n, 201 if n <= 200 else 1) for n in range(300)]
    assert_same_rows(joined_df.select("id", "count"), expected)
