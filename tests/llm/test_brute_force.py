"""Compare query results on generated data, row by row, with independent Python implementations."""

import math
import re
import string
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pytest

from landtally.llm import queries
from tests.llm.corpus import split_lowercase_words, words_of
from tests.llm.test_quality_rules import compute_quality_metrics
from tests.support import assert_same_rows

GAMMA, MASK = 0x9E3779B97F4A7C15, 2**64 - 1
CHARACTER_CLASSES = [string.ascii_uppercase, string.digits, ".", ",;:", "!?"]
CHARACTER_CLASSES += ["#$%&*+<=>@\\^_`|~[]{}", " \t", "\n"]


@pytest.fixture(scope="module")
def small_dir(data_root):
    return data_root / "sf0.001"


def read(data_dir, name="documents"):
    return list(pd.read_parquet(data_dir / f"{name}.parquet").itertuples())


def is_held_out(doc_id, fold, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


def run_and_capture_model(spark, monkeypatch, query, trainer_name, data_dir):
    """Run the query and return the per-document scores and the model it trained."""
    models, train = [], getattr(queries, trainer_name)

    def train_and_capture(*args, **kwargs):
        models.append(train(*args, **kwargs))
        return models[0]

    monkeypatch.setattr(queries, trainer_name, train_and_capture)
    return query(spark, str(data_dir)).select("doc_id", "score").collect(), models[0]


def test_boilerplate_removal(spark, data_root):
    rows = read(data_root / "sf0.01")
    sources_by_line = defaultdict(set)
    for row in rows:
        for line in filter(words_of, row.text.split("\n")):
            sources_by_line[tuple(words_of(line))].add(row.source)

    def build_expected_row(row):
        lines = row.text.split("\n")
        retained_lines = [
            line for line in lines if len(sources_by_line[tuple(words_of(line))]) < 5
        ]
        num_removed_words = len(words_of(row.text)) - len(
            words_of("\n".join(retained_lines))
        )
        return (
            row.doc_id,
            row.source,
            "\n".join(retained_lines),
            len(lines) - len(retained_lines),
            num_removed_words,
        )

    assert any(build_expected_row(row)[-1] for row in rows)
    result_df = queries.boilerplate_free_texts(spark, str(data_root / "sf0.01"))
    assert_same_rows(result_df, map(build_expected_row, rows))


def test_quality_rule_verdicts(spark, data_root, tmp_path):
    documents = pd.read_parquet(data_root / "sf0.1/documents.parquet")
    documents = documents[documents["source"].isin(documents["source"].unique()[:4])]
    documents.to_parquet(tmp_path / "documents.parquet", index=False)
    rows = read(tmp_path)
    doc_ids_by_line = defaultdict(set)

    def build_line_key(row, line):
        normalised = " ".join(words_of(line))
        has_letter = any(map(str.isalpha, normalised))
        return row.source, (
            re.sub("[0-9]+", "0", normalised.lower()) if has_letter else normalised
        )

    for row in rows:
        for line in filter(words_of, row.text.split("\n")):
            doc_ids_by_line[build_line_key(row, line)].add(row.doc_id)

    def build_expected_row(row):
        removed_lines = [
            x
            for x in row.text.split("\n")
            if len(doc_ids_by_line[build_line_key(row, x)]) > 10
        ]
        metrics = compute_quality_metrics(row.text)
        num_removed_words = len(words_of(" ".join(removed_lines)))
        fails_rules = metrics[0] < 50 or 2 * metrics[-1] > metrics[0]
        is_mostly_removed = 2 * num_removed_words > metrics[0]
        flags = (
            fails_rules,
            not fails_rules and not is_mostly_removed,
            is_mostly_removed,
        )
        return row.doc_id, *metrics, *flags, len(removed_lines), num_removed_words

    expected_rows = [build_expected_row(row) for row in rows]
    assert any(expected_row[-1] for expected_row in expected_rows)
    assert_same_rows(queries.quality_rule_verdicts(spark, str(tmp_path)), expected_rows)


@cache
def ngram_bucket(ngram):
    hash_value = 0
    for character in ngram:
        hash_value = (hash_value + ord(character)) * 0x9E3779B1 % 2**32
    return hash_value >> 10


def count_ngrams(text):
    padded = f" {' '.join(text.lower().split())} "
    ngrams = (
        padded[n : n + size]
        for size in (4, 5, 6)
        for n in range(len(padded) - size + 1)
    )
    return Counter(map(ngram_bucket, ngrams))


def test_toxicity_ratios_and_scores(spark, small_dir, monkeypatch):
    args = queries.toxicity_scores, "train_toxicity_model", small_dir
    scores, model = run_and_capture_model(spark, monkeypatch, *args)
    texts = {row.doc_id: row.text for row in read(small_dir)}
    ngram_counts = {doc_id: count_ngrams(text) for doc_id, text in texts.items()}
    train_labels = [
        row for row in read(small_dir, "labels") if not is_held_out(row.doc_id, 0, 5)
    ]

    def smoothed_frequency(bucket, label):
        examples = [
            ngram_counts[row.doc_id] for row in train_labels if row.toxic == label
        ]
        pseudo_count = 2 * len(examples) / len(train_labels)
        return (sum(bucket in example for example in examples) + pseudo_count) / len(
            examples
        )

    ratios = [
        math.log(smoothed_frequency(x, 1) / smoothed_frequency(x, 0))
        for x in model.buckets.tolist()
    ]
    assert len(ratios) > 10 and model.ratios == pytest.approx(ratios)

    def compute_score(doc_id):
        bucket_counts = (
            ngram_counts[doc_id][bucket] for bucket in model.buckets.tolist()
        )
        saturated_counts = [
            count / (count + 1 + len(texts[doc_id]) / 500) for count in bucket_counts
        ]
        return sigmoid(
            model.bias + math.sumprod(saturated_counts, model.weights * ratios)
        )

    assert_same_rows(scores, [(doc_id, compute_score(doc_id)) for doc_id in texts])


@cache
def string_hash(text):
    data, total = text.encode(), 0
    for start in range(0, max(len(data), 1), 8):
        block = int.from_bytes(data[start : start + 8], "little")
        value = block + (len(data) - start) * GAMMA & MASK
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & MASK
        value = (value ^ value >> 27) * 0x94D049BB133111EB & MASK
        total += value ^ value >> 31
    return total & MASK


def extract_quality_features(text, n_chars):
    def duplicate_fraction(items):
        return (len(items) - len(set(items))) / max(len(items), 1)

    words = split_lowercase_words(text)
    word_sizes = [len(word.encode()) for word in words]
    num_words = max(len(words), 1)
    statistics = [
        *(
            sum(map(text.count, char_class)) / max(len(text.encode()), 1)
            for char_class in CHARACTER_CLASSES
        ),
        min(math.log1p(len(words)) / 10, 1),
        20 / (20 + len(words)),
        sum(size <= 3 for size in word_sizes) / num_words,
        sum(size >= 16 for size in word_sizes) / num_words,
        duplicate_fraction(words),
        duplicate_fraction([*zip(words, words[1:], words[2:])]),
        duplicate_fraction([*filter(None, text.split("\n"))]),
    ]
    metadata_index = (
        15 + string_hash(f"n_chars={math.floor(math.log2(n_chars + 1))}.0") % 256
    )
    bag_of_words = Counter(15 + 256 + string_hash(word) % 16384 for word in words)
    features = (
        dict(enumerate(statistics))
        | {metadata_index: 1}
        | {x: n / num_words for x, n in bag_of_words.items()}
    )
    return list(features), np.sqrt(list(features.values()))


def test_quality_scores_match_naive_pairwise_sum(spark, small_dir, monkeypatch):
    args = queries.quality_scores, "train_quality_model", small_dir
    scores, model = run_and_capture_model(spark, monkeypatch, *args)

    def compute_score(row):
        indices, values = extract_quality_features(row.text, row.n_chars)
        vectors = model.machine.factors[:, indices] * values
        interactions = sum(
            (vectors[:, :n].T @ vectors[:, n]).sum() for n in range(len(indices))
        )
        return sigmoid(
            model.machine.bias + model.machine.weights[indices] @ values + interactions
        )

    assert_same_rows(
        scores, [(row.doc_id, compute_score(row)) for row in read(small_dir)]
    )


@pytest.mark.parametrize(
    "query, fold, folds",
    [(queries.toxicity_scores, 0, 5), (queries.quality_scores, 1, 3)],
)
def test_held_out_labels_and_excluded_columns_do_not_affect_scores(
    spark, small_dir, tmp_path, query, fold, folds
):
    labels = pd.read_parquet(small_dir / "labels.parquet")
    held_out_mask = [is_held_out(doc_id, fold, folds) for doc_id in labels["doc_id"]]
    labels.loc[held_out_mask, ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    documents = pd.read_parquet(small_dir / "documents.parquet")
    documents.assign(lang="other", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert any(held_out_mask)
    assert_same_rows(query(spark, str(tmp_path)), query(spark, str(small_dir)))
