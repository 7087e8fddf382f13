import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landtally.llm import fill_in_middle
from landtally.llm.code_points import ExceptionIndex
from landtally.llm.fill_in_middle import (
    UNITS,
    Sentinels,
    apply_fim_transform,
    restore_original_text,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_doc,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan

PATTERNS = {"token": "[A-Za-z]+|[^A-Za-z]", "character": "(?s)."}


def split_text(text, unit, random_values):
    units = re.findall(PATTERNS[unit], text)
    low, high = sorted(value % (len(units) + 1) for value in random_values)
    return len(units), *map("".join, (units[:low], units[low:high], units[high:]))


def apply_fill_in_middle(doc_id, text, unit, sentinels):
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    random_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    n_units, prefix, middle, suffix = split_text(text, unit, random_values[:2])
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or random_values[2] % 100 >= 90
    ):
        return text, "plain", n_units, None, None
    prefix_part = sentinels[0] + prefix
    suffix_part = sentinels[1] + suffix
    middle_part = sentinels[2] + middle
    if random_values[3] % 100 < 20:
        return (
            suffix_part + prefix_part + middle_part,
            "spm",
            n_units,
            len(prefix),
            len(middle),
        )
    return (
        prefix_part + suffix_part + middle_part,
        "psm",
        n_units,
        len(prefix),
        len(middle),
    )


@given(st.text())
def test_index_converts_all_offsets_and_stores_only_multibyte_characters(text):
    index = ExceptionIndex.of(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert index.to_bytes(char_offsets).tolist() == byte_offsets.tolist()
    assert index.to_code_points(byte_offsets).tolist() == char_offsets.tolist()
    assert len(index.positions) == sum(not character.isascii() for character in text)


@given(
    st.sampled_from(UNITS),
    st.lists(
        st.tuples(EDGE_CASE_TEXTS, *[st.integers(0, 2**32 - 1)] * 2),
        min_size=1,
        max_size=5,
    ),
)
def test_batched_split_points_match_per_text_reference(unit, rows):
    actual = fill_in_middle._find_cuts(unit, *map(pa.array, zip(*rows))).to_pylist()
    for split_points, (text, *random_values) in zip(actual, rows):
        n_units, prefix, middle, _ = split_text(text, unit, random_values)
        sizes = [len(prefix.encode()), len(middle.encode()), len(prefix), len(middle)]
        assert list(split_points.values()) == [n_units, *sizes]


@pytest.mark.parametrize(
    "unit, marks",
    [("token", ("<P>", "<S>", "<M>")), ("character", ("«pre»", "«suf»", "«.*»"))],
)
def test_edge_case_rows_are_transformed_and_restored(spark, unit, marks):
    texts = ["<", "<S<M<P", "P>S>M>", "a <M> b", "«suf»", "«.*", "é雑😀 Zz@[`{" * 3]
    rows = [
        make_doc(doc_id, texts[doc_id % 7]) for doc_id in range(350)
    ] + EDGE_CASE_ROWS
    conflicting_df = with_conflicting_columns(
        create_documents_df(spark, rows)
    ).withColumnRenamed("key", "FORM")
    result_df = apply_fim_transform(conflicting_df, unit, sentinels=Sentinels(*marks))
    columns = ["text", "form", "n_units", "prefix_chars", "middle_chars"]
    expected = [
        (*apply_fill_in_middle(doc_id, text or "", unit, marks), text or "", "clash")
        for doc_id, text, *_ in rows
    ]
    assert {row[1] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(
        result_df.select(*columns, restore_original_text(Sentinels(*marks)), "cut"),
        expected,
    )


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>"), ("<P>", "P"), ("<P>", ">S"), ("|P|",), ("",)]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_plan_has_one_python_udf_and_no_shuffle(spark):
    plan = get_final_plan(
        apply_fim_transform(create_documents_df(spark, EDGE_CASE_ROWS[:5])).select(
            restore_original_text()
        )
    )
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan


def test_empty_input(spark):
    assert apply_fim_transform(create_documents_df(spark, [])).collect() == []
