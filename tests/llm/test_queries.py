"""Validate the queries on generated data against reference SQL, tokenizer libraries and labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from landtally import plain_sql
from landtally.llm import queries
from tests.llm.corpus import words_of
from tests.support import assert_same_rows, get_final_plan


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")["text"]
        .sort_index()
    )


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def pack_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "name",
    [
        "exact_copies",
        "boilerplate_free_texts",
        "top_collocations",
        "fill_in_middle_digests",
    ],
)
def test_query_matches_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = connection.sql(plain_sql.load_statement(name))
        result_df = getattr(queries, name)(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_bigram_model_outperforms_baseline_on_held_out_texts(spark, data_dir, texts):
    scores = queries.language_model_scores(spark, data_dir).toPandas()
    train_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    ]
    assert set(scores["train_tokens"]) == {
        sum(len(words_of(text)) + 1 for text in train_texts)
    }
    held_out = scores[scores["held_out"]]
    assert len(held_out) == len(texts) - len(train_texts)
    assert held_out["base_score"].sum() < held_out["score"].sum() < 0


@pytest.mark.parametrize(
    "query, label, folds, held_out_fold",
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_classifiers_have_high_recall_on_held_out_labels(
    spark, data_root, query, label, folds, held_out_fold
):
    dataset_dir = str(data_root / "sf0.1")
    scores = query(spark, dataset_dir).toPandas()
    assert list(scores["held_out"]) == [
        assign_fold(doc_id, folds) == held_out_fold for doc_id in scores["doc_id"]
    ]
    labeled = scores[scores["held_out"]].merge(
        pd.read_parquet(f"{dataset_dir}/labels.parquet")
    )
    recalls = (labeled["predicted"] == labeled[label]).groupby(labeled[label]).mean()
    assert len(recalls) == 2 and recalls.min() > 0.9


def test_digests_match_full_text_tokenization(spark, data_dir, texts, plain_tiktoken):
    def build_expected_row(doc_id, text):
        token_ids = plain_tiktoken(text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(token_ids), text.encode())
        )
        return doc_id, len(token_ids), *digests

    result_df = queries.byte_bpe_digests(spark, data_dir)
    assert_same_rows(result_df, [build_expected_row(*entry) for entry in texts.items()])
    assert get_final_plan(result_df).count("EvalPython") == 1


def test_assigns_all_documents_to_forty_size_balanced_shards(spark, data_dir, texts):
    assignments = (
        queries.shard_assignments(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert assignments.index.equals(texts.index)
    assert list(assignments["size"]) == [len(text.encode()) + 16 for text in texts]
    assert list(assignments["text_crc32"]) == [
        zlib.crc32(text.encode()) for text in texts
    ]
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(40))
        and np.ptp(shard_sizes) <= assignments["size"].max()
    )
    assert all(
        sorted(shard["slot"]) == list(range(len(shard)))
        for _, shard in assignments.groupby("shard")
    )
    assert assignments.groupby(texts)["shard"].nunique().max() == 1


def test_token_store_contains_all_token_ids_in_order(
    spark, data_dir, texts, plain_tokenizers
):
    encode = plain_tokenizers()
    expected = []
    start = 0
    for doc_id, text in texts.items():
        token_ids = [*encode(text), 2]
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        start += len(token_ids)
    assert_same_rows(queries.token_store_checksums(spark, data_dir), expected)


def test_mixing_rates_match_target_language_weights(spark, data_dir):
    rates = queries.mixing_rates(spark, data_dir).toPandas()
    rates = rates.merge(pd.read_parquet(f"{data_dir}/documents.parquet"))
    assert (rates["domain"] == rates["lang"]).mean() > 0.98
    tokens_by_lang = (rates["n_tokens"] * rates["rate"]).groupby(rates["lang"]).sum()
    shares = (tokens_by_lang / rates["n_tokens"].sum()).to_dict()
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.01)
