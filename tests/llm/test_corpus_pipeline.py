"""Tests for the corpus pipeline and its stages, using a synthetic corpus."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from landtally.llm.documents import DOCUMENT_COLUMNS, read_documents
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    SCHEMA,
    make_doc,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_arrow_table, assert_same_rows

STAGES = dict(corpus_pipeline.STAGES)
SYLLABLES = {"en": "ba de ki lo mu", "de": "xo yu zi fa go"}
LANGUAGES = ["en"] * 9 + ["de"]
DOCUMENT_TEXTS = {
    n: generate_text(n, 80, SYLLABLES[LANGUAGES[n % 10]]) for n in range(300)
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    def make_doc_with_footer(doc_id, body, lang):
        return make_doc(
            doc_id, f"{body}\nAll rights reserved", f"site{doc_id % 12}", lang
        )

    clean_docs = [
        make_doc_with_footer(n, body, LANGUAGES[n % 10])
        for n, body in DOCUMENT_TEXTS.items()
    ]
    near_duplicates = [
        make_doc_with_footer(300 + n, DOCUMENT_TEXTS[n].capitalize(), LANGUAGES[n % 10])
        for n in range(40)
    ]
    low_quality_docs = [
        make_doc(400 + n, generate_text(-n).upper().replace(" ", "!! "))
        for n in range(60)
    ]
    labels = [
        (row[0], int(row[0] < 400), 0) for row in (clean_docs + low_quality_docs)[::3]
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        to_arrow_table(clean_docs + near_duplicates + low_quality_docs, SCHEMA),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(to_arrow_table(labels, LABEL_SCHEMA), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir, plain_tiktoken):
    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id for row in encoded_rows} < DOCUMENT_TEXTS.keys()
    assert all(
        row.token_ids == plain_tiktoken(DOCUMENT_TEXTS[row.doc_id])
        for row in encoded_rows
    )
    assert all(row.decodes_to_text for row in encoded_rows)
    german_ids = [row.doc_id for row in encoded_rows if row.lang == "de"]
    assert set(german_ids) == set(range(9, 300, 10))
    assert len(german_ids) / len(encoded_rows) == pytest.approx(1 / 3, abs=0.05)


def run_stage_with_corpus(spark, data_dir, stage_name, rows):
    """Run a stage on ``rows`` plus the labelled bilingual corpus; return the output for ``rows``."""
    corpus_df = read_documents(spark, data_dir).unionByName(
        create_documents_df(spark, rows)
    )
    result_df = STAGES[stage_name](spark, with_conflicting_columns(corpus_df), data_dir)
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    return [tuple(row) for row in result_df.collect() if row.doc_id not in range(460)]


@pytest.mark.parametrize(
    "name, places",
    [("line_dedup", range(3, 12)), ("simhash_near_dedup", [0, 3, 4, 5, 7, 8, 10, 11])],
)
def test_dedup_stages_retain_expected_edge_case_rows(spark, data_dir, name, places):
    output_rows = run_stage_with_corpus(spark, data_dir, name, EDGE_CASE_ROWS)
    assert_same_rows(output_rows, [EDGE_CASE_ROWS[index] for index in places])


@pytest.mark.parametrize("name", ["quality_classifier", "mixing"])
def test_stage_without_training_data_retains_all_edge_case_rows(spark, data_dir, name):
    result_df = STAGES[name](
        spark,
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        data_dir,
    )
    assert_same_rows(result_df, EDGE_CASE_ROWS)


def test_trained_classifier_filters_edge_case_rows_by_text(spark, data_dir):
    low_quality_text = generate_text("junk").upper().replace(" ", "!! ")
    clean_docs = [
        make_doc(None, DOCUMENT_TEXTS[1], None, None),
        *[make_doc(906, DOCUMENT_TEXTS[2])] * 2,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *clean_docs,
        make_doc(None, low_quality_text),
        make_doc(906, low_quality_text),
    ]
    output_rows = run_stage_with_corpus(spark, data_dir, "quality_classifier", rows)
    assert set(clean_docs) <= set(output_rows) and all(
        row[1] != low_quality_text for row in output_rows
    )
    assert all(output_rows.count(row) == rows.count(row) for row in output_rows)


def test_language_mixing_upsamples_edge_case_rows_by_text(spark, data_dir):
    german_docs = [
        make_doc(None, DOCUMENT_TEXTS[9], None, None),
        *[make_doc(906, DOCUMENT_TEXTS[19], lang="de")] * 2,
    ]
    blank_docs = [
        *EDGE_CASE_ROWS[:3],
        EDGE_CASE_ROWS[-1],
        make_doc(907, None, lang="fr"),
    ]
    row_counts = Counter(
        run_stage_with_corpus(spark, data_dir, "mixing", blank_docs + german_docs)
    )
    assert [row_counts[row] for row in blank_docs] == [1] * 5
    assert (
        row_counts[german_docs[0]] >= 2
        and row_counts[german_docs[1]] >= 4
        and row_counts[german_docs[1]] % 2 == 0
    )


def test_encodes_edge_case_rows(spark, data_dir):
    df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    encoded_df = corpus_pipeline.encode_to_ids(spark, df, data_dir)
    assert_same_rows(
        encoded_df.select("doc_id", "decodes_to_text"),
        [(x[0], True) for x in EDGE_CASE_ROWS],
    )


def test_strip_boilerplate_updates_lengths_and_drops_empty_documents(spark, data_dir):
    boilerplate_only_docs = [make_doc(10, "ad"), make_doc(11, "ad\n \nad\n")]
    df = create_documents_df(
        spark,
        [make_doc(n, f"ad\né{n}", f"site{n}") for n in range(10)]
        + boilerplate_only_docs,
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, df, data_dir)
    assert_same_rows(stripped_df, [make_doc(n, f"é{n}", f"site{n}") for n in range(10)])


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name):
    assert STAGES[name](spark, create_documents_df(spark, []), data_dir).collect() == []
