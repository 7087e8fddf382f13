import csv
import io
import sys

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from landtally.functions.labels import (
    ASCII_SPACE,
    UNICODE_SPACE,
    case_recode,
    is_listed,
    replace_exact,
    replace_substring,
    scenario_label,
    trim,
)
from landtally.functions.numbers import (
    is_finite,
    magnitude,
    rescale,
    steady_mean,
    strict_sum,
    to_value,
    to_year,
)
from landtally.functions.records import split_record
from landtally.session import session_settings
from tests.support import INF, NAN, ZERO_WIDTH, assert_same_rows, table

few_examples = settings(max_examples=15, deadline=None, database=None)


def evaluate(spark, expression, inputs, data_type="string"):
    df = table(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_unicode_space_matches_white_space_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert sorted(UNICODE_SPACE) == regex.findall(r"\p{White_Space}", all_chars)


@pytest.mark.parametrize(
    "padding", [ASCII_SPACE, UNICODE_SPACE, ""], ids=["ascii", "all", "none"]
)
@few_examples
@given(
    st.lists(
        st.text(UNICODE_SPACE + ZERO_WIDTH + "\0!a~àé雑😀", max_size=4), min_size=40
    )
)
def test_trim_strips_only_padding_characters(spark, padding, labels):
    expected = [label.strip(padding) for label in labels]
    assert evaluate(spark, trim("x", padding), [*labels, None]) == [*expected, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_year_truncates_decimals_and_returns_null_for_invalid_input(spark, ansi):
    years = {
        "2010": 2010,
        " 2040.0\t": 2040,
        "2030.7": 2030,
        "2.05e3": 2050,
        "-0.9": 0,
        "+7.": 7,
    }
    invalid_years = [
        None,
        "",
        "NA",
        "y2010",
        "2010d",
        "0x7DA",
        "NaN",
        "Inf",
        "3e9",
        "1e999",
        "２０１０",
        ".",
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(spark, to_year(col("x")), [*years, *invalid_years])
    assert actual == [*years.values(), *[None] * len(invalid_years)]


def test_to_value_parses_only_decimals_inf_and_nan(spark):
    values = {
        "1.2E+03": 1200.0,
        " 4.5 ": 4.5,
        "-.5": -0.5,
        "Inf": INF,
        " -Inf": -INF,
        "NaN": NAN,
    }
    values |= dict.fromkeys(["NA", "Eps", "12,5", "inf", "Infinity", "1d", "", None])
    actual = evaluate(spark, to_value(col("x")), values)
    assert_same_rows(enumerate(actual), enumerate(values.values()))


def test_replaces_world_by_exact_or_substring_match(spark):
    regions = ["World", "RestOfWorld", "WORLD", None]
    region_col = col("x")
    assert evaluate(spark, replace_exact(region_col, "World", "WLD"), regions) == [
        "WLD",
        *regions[1:],
    ]
    substring_result = evaluate(
        spark, replace_substring(region_col, "World", "WLD"), regions
    )
    assert substring_result == ["WLD", "RestOfWLD", "WORLD", None]


def test_case_recode_does_not_chain_mappings(spark):
    recoded_col = case_recode(col("x"), {"CH4": "ECH4", "ECH4": "ECH4_eq"})
    assert evaluate(spark, recoded_col, ["CH4", "ECH4", "ch4", None]) == [
        "ECH4",
        "ECH4_eq",
        None,
        None,
    ]
    assert evaluate(spark, case_recode(col("x"), {}), ["CH4"]) == [None]


def test_is_listed_returns_false_for_null(spark):
    assert evaluate(spark, is_listed(col("x"), ["a"]), ["a", "b", None]) == [
        True,
        False,
        False,
    ]
    assert evaluate(spark, is_listed(col("x"), []), ["a", None]) == [False, False]


def test_scenario_label_renders_null_part_as_na(spark):
    label_col = scenario_label([lit("SSP2"), "x", lit("BASE")])
    assert evaluate(spark, label_col, [None, ""]) == ["SSP2-NA-BASE", "SSP2--BASE"]


def test_rescale_divides_and_returns_null_for_zero_divisor(spark):
    assert evaluate(spark, rescale(col("x"), 1000), [9.0], "double") == [9 / 1000]
    assert evaluate(spark, rescale(col("x"), 0), [9.0], "double") == [None]


def test_is_finite_returns_false_for_null_nan_and_inf(spark):
    actual = evaluate(
        spark, is_finite("x"), [0.0, -1e308, None, NAN, INF, -INF], "double"
    )
    assert actual == [True, True, False, False, False, False]


@pytest.mark.parametrize(
    "aggregate, values, expected",
    [
        (strict_sum, [1.0, 2.0], 3.0),
        (strict_sum, [1.0, None], None),
        (strict_sum, [1.0, INF], INF),
        (steady_mean, [0.1, 0.1, 0.1], 0.1),
        (steady_mean, [1.0, 2.0], 1.5),
        (magnitude, [-1.0, 2.0, NAN, INF, None], 3.0),
        (magnitude, [None], 0.0),
    ],
)
def test_aggregates(spark, aggregate, values, expected):
    assert evaluate(spark, aggregate("x"), values, "double") == [expected]


@few_examples
@given(st.lists(st.lists(st.text('a ,"\\\r\né', max_size=4), min_size=1), min_size=20))
def test_split_record_round_trips_csv_writer_output(spark, records):
    lines = []
    for fields in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert evaluate(spark, split_record(col("x")), lines) == records


def test_split_record_returns_null_for_malformed_records(spark):
    lines = ['"open', 'in"side', '"closed"early', ' "late"', '"""', "bare\nbreak"]
    assert evaluate(spark, split_record(col("x")), lines) == [None] * len(lines)


def test_split_record_handles_very_long_quoted_field(spark):
    line = '"' + 'x""' * 200_000 + '",end'
    assert evaluate(spark, split_record(col("x")), [line]) == [['x"' * 200_000, "end"]]
