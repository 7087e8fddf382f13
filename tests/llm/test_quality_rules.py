from collections import defaultdict

import pytest

from landtally.llm.quality_rules import (
    QUALITY_METRICS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def compute_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_positions = defaultdict(list)
    for start in range(len(words) - 2):
        trigram_positions[tuple(words[start : start + 3])] += [
            start,
            start + 1,
            start + 2,
        ]
    repeated_positions = {
        pos
        for positions in trigram_positions.values()
        if len(positions) > 3
        for pos in positions
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_and_base_rules_at_threshold_boundaries(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    rows = [
        make_doc(1, "a a a a\n#é\n \n#é\n \n#é "),
        make_doc(2, " ".join(distinct_words[:49])),
        make_doc(3, " ".join(distinct_words[:25] + ["x"] * 25)),
        make_doc(4, " ".join(distinct_words[:24] + ["x"] * 26)),
    ]
    assert_same_rows(
        apply_quality_rules(create_documents_df(spark, rows)).select(
            "doc_id", *QUALITY_METRICS, "kept"
        ),
        [
            (1, 7, 10, 3, 1, 4, False),
            (2, 49, 137, 0, 0, 0, False),
            (3, 50, 90, 0, 0, 25, True),
            (4, 50, 88, 0, 0, 26, False),
        ],
    )


def test_removes_template_lines_per_host_and_rejects_documents_left_too_short(spark):
    menu = generate_text("menu", 59)
    unique_texts = [generate_text(seed, 60) for seed in range(3)]
    rows = [
        make_doc(0, f"{menu} 2024\n{unique_texts[0]}"),
        make_doc(1, f"{unique_texts[1]}\n{menu.upper()}  7"),
        make_doc(2, f"{menu} 1\n{generate_text('thin', 59)}"),
        *[make_doc(3, f"{menu} 1", "repeated")] * 3,
        *(
            make_doc(10 + n, f"{menu} 1" if n < 3 else generate_text(-n, 60), "large")
            for n in range(12)
        ),
    ]
    thresholds = QualityThresholds(line_documents=2, line_share=0.25)
    results = apply_quality_rules(
        create_documents_df(spark, rows), limits=thresholds
    ).collect()
    assert sorted(row.doc_id for row in results if row.removed_lines) == [0, 1, 2]
    assert [(row.doc_id, row.depleted) for row in results if not row.kept] == [
        (2, True)
    ]
    assert {row.text for row in results if row.doc_id < 2} == set(unique_texts[:2])


@pytest.mark.parametrize("host_size", [500, 50_000])
def test_template_detection_is_independent_of_host_size(spark, host_size):
    texts = [generate_text("template", 100)] * 20 + [
        generate_text("at the limit", 100)
    ] * 10
    texts += ["filler"] * (host_size - len(texts))
    result_df = apply_quality_rules(
        create_documents_df(spark, [make_doc(*entry) for entry in enumerate(texts)])
    )
    assert_same_rows(
        result_df.where("doc_id < 30").select("removed_words", "depleted", "kept"),
        [(100, True, False)] * 20 + [(0, False, True)] * 10,
    )


def test_distinct_numeric_tables_are_not_treated_as_templates(spark):
    def make_numeric_table(page):
        rows = (
            " ".join(str(1000 * page + 10 * y + x) for x in range(10)) for y in range(6)
        )
        return "\n".join([f"Page {page} of 11", "1 2 3", *rows])

    result_df = apply_quality_rules(
        create_documents_df(
            spark, [make_doc(n, make_numeric_table(n)) for n in range(1, 12)]
        )
    )
    assert_same_rows(result_df.select("removed_lines", "kept"), [(2, True)] * 11)


def test_metrics_cover_full_text_of_edge_case_rows(spark):
    result_df = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        result_df.select("doc_id", "text", *QUALITY_METRICS, "kept"),
        [
            (*row[:2], *compute_quality_metrics(row[1]), len(words_of(row[1])) >= 50)
            for row in EDGE_CASE_ROWS
        ],
    )


def test_empty_input(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []
