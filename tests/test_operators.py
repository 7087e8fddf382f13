from random import Random

import numpy as np
import pytest

from landtally.operators.columns import union_by_name
from landtally.operators.filters import (
    filter_scenarios,
    in_years,
    is_excluded,
    filter_matching,
)
from landtally.operators.hierarchy import find_leaf_ancestors
from landtally.operators.joins import null_safe_join
from landtally.operators.ordering import add_row_numbers, sort_by_scenario
from landtally.operators.percentiles import exact_percentiles
from landtally.operators.recoding import recode_or_drop, recode_or_keep, recode_or_null
from landtally.operators.totals import combine_variables, sum_by
from landtally.session import session_settings
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    create_cleaned_facts_df,
    make_fact,
    report_row,
    reports,
    table,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_codes_df(spark, *values, name="code"):
    return table(spark, [(value,) for value in values], f"{name} string")


@pytest.mark.parametrize("as_table", [False, True])
@pytest.mark.parametrize(
    "recode, expected",
    [
        (recode_or_drop, ["b", "c", "c"]),
        (recode_or_null, ["b", "c", "c", None, None]),
        (recode_or_keep, ["b", "c", "c", "z", None]),
    ],
)
def test_recoding(spark, recode, expected, as_table):
    lookup = {"a": "b", "b": "c"}
    if as_table:
        lookup = table(spark, lookup.items(), "old string, new string")
    recoded_df = recode(
        create_codes_df(spark, "a", "b", "b", "z", None), "code", lookup
    )
    assert_same_rows(recoded_df, [(code,) for code in expected])


@pytest.mark.parametrize("as_table", [False, True])
def test_filters_by_code_list(spark, as_table):
    def make_code_list(*values):
        return create_codes_df(spark, *values) if as_table else values

    df = create_codes_df(spark, "a", "a", "b", None, name="scenario")
    assert_same_rows(
        filter_scenarios(df, make_code_list("a", "a", "x")), [("a",), ("a",)]
    )
    assert_same_rows(filter_scenarios(df, make_code_list()), df)
    assert_same_rows(
        df.where(~is_excluded(scenario=make_code_list("a"))), [("b",), (None,)]
    )


def test_filter_matching_requires_all_conditions(spark):
    df = table(
        spark,
        [("a", "x"), ("a", "y"), ("b", "x"), (None, "x")],
        "one string, two string",
    )
    assert_same_rows(filter_matching(df, one="a", two=["x", "z"]), [("a", "x")])


def test_in_years_requires_exact_match_on_string_column(spark):
    df = create_codes_df(spark, "2040", "2040.0", " 2040", "junk", None, name="year")
    assert_same_rows(df.where(in_years(df, [2040])), [("2040",)])


def test_union_by_name_keeps_duplicates_and_fills_missing_columns(spark):
    wide_df = table(spark, [(1, "a")], "n int, code string")
    narrow_df = create_codes_df(spark, "a")
    union_df = union_by_name(
        wide_df, wide_df.select("code", "n"), narrow_df, fill_missing=True
    )
    assert_same_rows(union_df, [(1, "a"), (1, "a"), (None, "a")])


def test_sum_by_groups_by_all_other_columns_by_default(spark):
    rows = [("a", 1.0), ("a", 2.0), (None, 4.0), ("b", 1.0), ("b", None)]
    totals_df = sum_by(table(spark, rows, "code string, value double"))
    assert_same_rows(totals_df, [("a", 3.0), (None, 4.0), ("b", None)])


def test_combine_variables_allows_missing_members(spark):
    facts_df = create_cleaned_facts_df(
        spark,
        [
            make_fact("A", value=2.0),
            make_fact("B", "t/ha"),
            make_fact("A", allrun="r2"),
        ],
    )
    combined_df = combine_variables(facts_df, {"AB": ["A", "B"], "CD": ["C", "D"]})
    assert_same_rows(combined_df.select("var_id", "value"), [("AB", 3.0)])
    with pytest.raises(ValueError, match="one total only"):
        combine_variables(facts_df, {"AB": ["A", "B"], "AC": ["A", "C"]})


def test_null_safe_join_matches_null_keys_separately_from_empty_strings(spark):
    right_df = table(spark, [(None, 1), ("", 2)], "code string, n int")
    joined_df = null_safe_join(
        create_codes_df(spark, None, "", "x"), right_df, ["code"], "left"
    )
    assert_same_rows(joined_df, [(None, 1), ("", 2), ("x", None)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = Random(1)
    values = [rng.choice([7, rng.randrange(300)]) for _ in range(3000)]
    df = table(spark, [(value,) for value in values], "n int").repartition(5)
    with session_settings(spark, NO_PARTITION_COALESCING):
        numbered_df = add_row_numbers(df, ["n"], "line")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == list(
        enumerate(sorted(values), start=1)
    )
    assert add_row_numbers(df.limit(0), ["n"], "line").collect() == []


def test_sort_by_scenario_uses_byte_order_with_nulls_first_and_nan_last(spark):
    sorted_rows = [
        *(
            report_row(scenario=name)
            for name in (None, "", " Z", "Z", "a", "é", "～", "😀")
        ),
        *(
            report_row(value, scenario="😁")
            for value in (None, -INF, 1.0, 1.0, INF, NAN)
        ),
    ]
    expected = [
        (row_number, *row.values())
        for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert_same_rows(sort_by_scenario(reports(spark, reversed(sorted_rows))), expected)


@pytest.mark.parametrize(
    "gather_limit", [10_000, 20, 0], ids=["gathered", "mixed", "spread"]
)
def test_exact_percentiles_match_numpy(spark, gather_limit):
    rng = Random(2)
    group_sizes = {"hot": 2000, None: 101, "pair": 2, "single": 1, "few": 7}
    groups = {
        key: [rng.randint(-50, 50) / 4 for _ in range(n)]
        for key, n in group_sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"low": 0.0, "p05": 0.05, "median": 0.5, "high": 1.0}
    df = table(spark, rows, "key string, x double").repartition(4)
    with session_settings(spark, NO_PARTITION_COALESCING):
        actual_df = exact_percentiles(df, ["key"], "x", quantiles, "n", gather_limit)
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("seed", range(3))
def test_leaf_ancestors_match_reference_traversal_of_cyclic_graph(spark, seed):
    rng = Random(seed)
    parents = {
        str(n): rng.choice([None, *[str(rng.randrange(90))] * 15]) for n in range(80)
    }
    expected = set()
    for leaf in parents.keys() - parents.values():
        ancestor = parents[leaf]
        while ancestor is not None and (leaf, ancestor) not in expected:
            expected.add((leaf, ancestor))
            ancestor = parents.get(ancestor)
    edges_df = table(spark, parents.items(), "item string, parent_item string")
    assert_same_rows(find_leaf_ancestors(edges_df), expected)
