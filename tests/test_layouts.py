import pytest
from pyspark.sql.functions import lit

from landtally.errors import LayoutError
from landtally.schema import RAW_COLUMNS
from landtally.sources.layouts import bind_columns, bind_legacy_columns
from tests.support import assert_same_rows, make_fact, create_raw_facts_df

LABEL_COLUMNS = (
    "ALLRUN VAR_ID VAR_UNIT ANYREGION ITEM_AG ALLSCEN1 ALLSCEN2 ALLSCEN3".split()
)
PLACEHOLDER_COLUMNS = [f"uni_{position}" for position in range(1, 11)]


@pytest.fixture
def raw(spark):
    return create_raw_facts_df(spark, [make_fact()])


@pytest.mark.parametrize(
    "names",
    [
        RAW_COLUMNS,
        [*LABEL_COLUMNS, "Year", "Value"],
        [*LABEL_COLUMNS, "ScenYear", "value"],
        [*PLACEHOLDER_COLUMNS[:9], "value"],
        ["uni_"] * 10,
    ],
)
def test_binds_supported_headers(raw, names):
    bound_df = bind_columns(raw.toDF(*names))
    assert bound_df.dtypes == raw.dtypes
    assert_same_rows(bound_df, [make_fact()])


def test_binding_by_name_ignores_column_order_and_extra_columns(raw):
    export_df = raw.select(
        lit("note").alias("a.b"), *reversed(raw.columns), lit(9).alias("Year")
    )
    assert_same_rows(bind_columns(export_df), [make_fact()])


def test_run_column_is_optional(raw):
    assert_same_rows(bind_columns(raw.drop("allrun")), [make_fact(allrun=None)])


def test_casts_labels_to_string_and_value_to_double(raw):
    export_df = raw.withColumns(
        {"allrun": lit(7), "scenyear": lit(2010), "value": lit("Eps")}
    )
    assert_same_rows(bind_columns(export_df), [make_fact(allrun="7", value=None)])


def test_error_lists_missing_columns(raw):
    with pytest.raises(LayoutError, match="Missing required columns: VAR_UNIT, Year$"):
        bind_columns(raw.drop("var_unit", "scenyear"))


def test_partial_placeholder_header_is_not_bound_by_position(raw):
    with pytest.raises(
        LayoutError, match="Missing required columns: VAR_ID, .*, ALLSCEN3$"
    ):
        bind_columns(raw.toDF(*PLACEHOLDER_COLUMNS[:8], "ScenYear", "value"))


def test_placeholder_header_requires_ten_columns(raw):
    with pytest.raises(LayoutError, match="needs 10 columns, not 11"):
        bind_columns(raw.select(lit(""), "*").toDF(*PLACEHOLDER_COLUMNS, "value"))
    with pytest.raises(LayoutError, match="needs 10 columns, not 9"):
        bind_columns(raw.drop("value").toDF(*PLACEHOLDER_COLUMNS[:9]))


def test_legacy_export_is_bound_by_position_regardless_of_column_names(raw):
    export_df = raw.select("allrun", lit("filler"), *RAW_COLUMNS[1:]).toDF(
        *["value"] * 11
    )
    assert_same_rows(bind_legacy_columns(export_df), [make_fact()])
    with pytest.raises(LayoutError, match="needs 11 columns, not 10"):
        bind_legacy_columns(raw)
