from pyspark.sql.functions import explode, length, lit, sequence

from landtally.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_doc,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_removes_only_lines_on_at_least_min_sites(spark):
    rows = [
        make_doc(1, "Accept cookies\nfirst\n\nlocal\nAccept cookies", "a"),
        make_doc(2, "local\n\nlocal\ntwo sites", "a"),
        make_doc(3, "local\naccept cookies", "a"),
        make_doc(4, "two sites\n\n Accept \t cookies\r\nlast\n", "b"),
        make_doc(5, "Accept cookies", None),
    ]
    cleaned_df = remove_boilerplate(create_documents_df(spark, rows), min_sites=3)
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "removed_lines", "removed_words"),
        [
            (1, "first\n\nlocal", 2, 4),
            (2, rows[1][1], 0, 0),
            (3, rows[2][1], 0, 0),
            (4, "two sites\n\nlast\n", 1, 2),
            (5, "", 1, 2),
        ],
    )


def test_min_sites_defaults_to_five(spark):
    rows = [
        make_doc(n, "All rights reserved.\nfour sites", f"site{n}") for n in range(4)
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, [*rows, make_doc(4, "All rights reserved.\nown")])
    )
    assert_same_rows(cleaned_df.select("text"), [("four sites",)] * 4 + [("own",)])


def test_site_counts_near_threshold_are_exact(spark):
    site_counts = [1, 30, 380, 398, 399, 400, 401, 420, 3000]
    lines_df = spark.createDataFrame(
        [(site_count,) for site_count in site_counts], "line int"
    )
    line_sites_df = lines_df.withColumn("site", explode(sequence(lit(1), "line")))
    boilerplate = find_boilerplate_lines(
        line_sites_df.union(line_sites_df), min_sites=400, sketch_bits=7
    ).collect()
    assert {(row.line, row.is_exact) for row in boilerplate} == {
        (400, True),
        (401, True),
        (420, True),
        (3000, False),
    }
    assert all(row.sites == row.line for row in boilerplate if row.is_exact)


def test_removes_only_boilerplate_from_edge_case_rows(spark):
    boilerplate_rows = [
        make_doc(905, "ad\nown", "b"),
        make_doc(905, "ad\nown", "b"),
        make_doc(None, "mine\nad", "c"),
        make_doc(7, LONG_TEXT.replace("\n", "\nad\n"), "a"),
    ]
    conflicting_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + boilerplate_rows)
    )
    cleaned_df = remove_boilerplate(conflicting_df, min_sites=3)
    assert cleaned_df.columns == [*conflicting_df.columns, "removed_words"]
    expected = [
        (905, "own", 1),
        (905, "own", 1),
        (None, "mine", 1),
        (7, LONG_TEXT, 19_999),
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "removed_lines", "key"),
        [
            (*row, "clash")
            for row in expected + [(*row[:2], 0) for row in EDGE_CASE_ROWS]
        ],
    )


def test_downstream_filter_does_not_resplit_text_per_line(spark):
    # Re-splitting the text for every line would be 200,000 times slower and take hours.
    documents_df = create_documents_df(
        spark, [make_doc(1, "ad\n" + "own\n" * 200_000, "a"), make_doc(2, "ad", "b")]
    )
    cleaned_df = remove_boilerplate(documents_df, min_sites=2).where(length("text") > 0)
    assert_same_rows(cleaned_df.select(length("text")), [(800_000,)])


def test_empty_input(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).collect() == []
