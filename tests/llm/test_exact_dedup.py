import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, lit, struct

from landtally.llm import exact_dedup
from landtally.llm.exact_dedup import DigestCollisionError, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, get_final_plan


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(words_of(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalised, members in groups.items():
        members.sort()
        digest = hashlib.sha256(normalised.encode()).hexdigest()
        for rank, (*_, doc_id) in enumerate(members):
            yield doc_id, members[0][2], len(members), rank == 0, digest


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        make_doc(1, "ab"),
        make_doc(3, "a b"),
        make_doc(2, "a\tb"),
        make_doc(4, "A b"),
        make_doc(5, "a\xa0b"),
    ]
    result_df = find_exact_duplicates(create_documents_df(spark, rows))
    assert_same_rows(
        result_df.drop("text_sha256"),
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
    )
    assert "Python" not in get_final_plan(result_df)


@pytest.mark.parametrize("fan_in, run_length", [(2, 16), (8, 1024)])
def test_matches_brute_force_for_any_tree_shape(spark, fan_in, run_length):
    rows = [
        make_doc(n, generate_text(n % 3 and n % 70, 5) + " " * (n % 4))
        for n in range(300)
    ] + EDGE_CASE_ROWS
    repartitioned_df = with_conflicting_columns(
        create_documents_df(spark, rows)
    ).repartition(11)
    assert_same_rows(
        find_exact_duplicates(repartitioned_df, fan_in, run_length),
        brute_force_dedup(rows),
    )


def test_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    original_text_key = exact_dedup._text_key
    monkeypatch.setattr(
        exact_dedup,
        "_text_key",
        lambda text: original_text_key(text).withField("digest", lit(b"same")),
    )
    result_df = find_exact_duplicates(
        create_documents_df(
            spark, [make_doc(1, "ab"), make_doc(2, "cd"), make_doc(3, "ab")]
        )
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


def test_raises_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_text_key", lambda x: struct(length(x).alias("digest"))
    )
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(
            create_documents_df(spark, [make_doc(1, "ab"), make_doc(2, "cd")])
        )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
