"""Test the report conversion against hand-computed rows. The synthetic input covers every rule."""

from dataclasses import replace

import pytest

from landtally.jobs.reports import run_report
from landtally.operators.columns import union_by_name
from landtally.operators.rules import apply_rules
from landtally.plans import extracts
from landtally.plans.profiles import PRESETS, load_profiles
from landtally.plans.report import build_report
from landtally.schema import FACT_COLUMNS
from landtally.sources.tables import read_facts, read_table
from tests.support import NBSP, assert_same_rows, make_fact, create_raw_facts_df

FACTS = [
    make_fact("Prod", "1000 t dm", 10, anyregion="World"),
    make_fact("YILD", "dm t/ha", 2.5),
    make_fact("Prod", "1000 t", 12),
    make_fact("Prod", "1000 t", 13, allrun="r2"),
    make_fact("ECH4", "Mt CO2eq/yr", 28),
    make_fact("CH4", "Mt CH4/yr", 9),
    make_fact("N2O", "Mt CO2eq/yr", 500),
    make_fact("NUTR", "gprot/cap/d", 80, scenyear="2000"),
    make_fact("NTRI", "gprot/cap/d", 60, scenyear="2100"),
    make_fact("LAND2", "1000 ha", 300, item_ag="3.Forest"),
    make_fact("LAND2", "1000 ha", 100, item_ag="1.1.AnnualCrp"),
    make_fact("LAND2", "1000 ha", 20, item_ag="1.2.1.PlantationFoodCrp"),
    make_fact("LAND2", "1000 ha", 3, item_ag="1.3.OthCrpLnd"),
    make_fact("LAND2", "1000 ha", 7, item_ag="1.2.2.PlantationEnerCrp"),
    make_fact("food", "1000 t", 40),
    make_fact("WAST", "1000 t", 2),
    make_fact("food", "1000 t", 8, allrun="r2"),
    make_fact("food", "1000 t", 5, allscen1="SSP1"),
    make_fact("WAST", "1000 t dm", 1),
    make_fact("FRTIN", "1000 t", 6),
    make_fact("FRTON", "1000 t", 4),
    make_fact("FRTIP", "1000 t", 3),
    make_fact("FRTOP", "1000 t", None),
    make_fact("ABII", "1000 ha", 1),
    make_fact("POPT", "Mln pers", 9, anyregion="CHE", item_ag="TOT"),
    make_fact("POPT", "Mln pers", 90, anyregion="ROW", item_ag="TOT"),
    make_fact("POPT", "Mln pers", 70, anyregion="RestOfWorld", item_ag="TOT"),
    make_fact("EMIS", "Mt CO2eq/yr", 11, item_ag="LUCR"),
    make_fact("EMIS", "Mt CO2eq/yr", 21, item_ag="PEAT"),
    make_fact("Area", "1000 ha", 14, scenyear="2015"),
    make_fact(" Area\t", "1000 ha", 15, scenyear="2020"),
    make_fact(f"Area{NBSP}", "1000 ha", 16, scenyear="2030"),
    make_fact("Area", "1000 ha", 17, scenyear="2040.0"),
    make_fact("Area", "1000 ha", 18, allscen3="BASE"),
    make_fact("prod", "1000 t", 99),
    make_fact("GDPT", "Bn USD 2005", 19, item_ag=None, allscen2=None, allscen3="BASE"),
    make_fact("Prod", "1000 t", 22, item_ag="IP_Biomass"),
]

# (region, item, variable, year, unit, value) rows that every conversion outputs for run r1 of
# scenario SSP2-REF-BSALL.
COMMON_ROWS = [
    ("WLD", "WHT", "PROD_dm", 2010, "1000 t", 10),
    ("EUR", "WHT", "YILD_dm", 2010, "t/ha", 2.5),
    ("EUR", "WHT", "Prod", 2010, "1000 t", 12),
    ("EUR", "WHT", "ECH4_eq", 2010, "MtCO2e", 28),
    ("EUR", "WHT", "ECH4", 2010, "ktCH4", 0.009),
    ("EUR", "WHT", "EN2O", 2010, None, 0.5),
    ("EUR", "WHT", "PROTO", 2000, "gprt/cap/day", 80),
    ("EUR", "WHT", "PROTI", 2100, "gprt/cap/day", 60),
    ("EUR", "FOR", "LAND", 2010, "1000 ha", 300),
    ("EUR", "CRP", "LAND", 2010, "1000 ha", 123),
    ("EUR", "ECP", "LAND", 2010, "1000 ha", 7),
    ("EUR", "WHT", "FRTIN", 2010, "1000 t", 6),
    ("EUR", "WHT", "FRTON", 2010, "1000 t", 4),
    ("EUR", "WHT", "FRTN", 2010, "1000 t", 10),
    ("EUR", "WHT", "FRTIP", 2010, "1000 t", 3),
    ("EUR", "WHT", "FRTOP", 2010, "1000 t", None),
    ("EUR", "WHT", "FRTP", 2010, "1000 t", None),
]
RERUN_PRODUCTION = ("EUR", "WHT", "Prod", 2010, "1000 t", 13)
BASE_AREA = ("EUR", "WHT", "Area", 2010, "1000 ha", 18)
BASE_INCOME = ("EUR", None, "GDPT", 2010, "bn USD 2005 MER", 19)


def make_food_row(value):
    return "EUR", "WHT", "FOOD", 2010, "1000 t", value


STANDARD_BSALL = [
    *COMMON_ROWS,
    RERUN_PRODUCTION,
    make_food_row(50),
    ("EUR", "WHT", "ABII", 2010, "1000 ha", 1),
    ("RestOfWorld", "TOT", "POPT", 2010, "Million", 70),
    ("EUR", "WHT", "Area", 2020, "1000 ha", 15),
    ("EUR", "WHT", "Area", 2040, "1000 ha", 17),
]
VARIANT_BSALL = [
    *STANDARD_BSALL,
    make_food_row(5),
    ("EUR", "WHT", "Area", 2030, "1000 ha", 16),
]

EXPECTED = {
    "standard": {
        "SSP2-REF-BSALL": STANDARD_BSALL,
        "SSP1-REF-BSALL": [make_food_row(5)],
        "SSP2-REF-BASE": [BASE_AREA],
        "SSP2-NA-BASE": [BASE_INCOME],
    },
    "baseline": {"BSALL": VARIANT_BSALL, "BASE": [BASE_AREA, BASE_INCOME]},
    "comprehensive": {"BSALL": VARIANT_BSALL},
    "soc": {"BASE": [BASE_AREA, BASE_INCOME]},
    "legacy": {
        "r1-SSP2-REF-BSALL": [
            *COMMON_ROWS,
            make_food_row(42),
            ("CHE", "TOT", "POPT", 2010, "Million", 9),
            ("RestOfWLD", "TOT", "POPT", 2010, "Million", 70),
            ("EUR", "LUCR", "EMIS", 2010, "MtCO2e", 11),
            ("EUR", "IP_Biomass", "Prod", 2010, "1000 t", 22),
        ],
        "r2-SSP2-REF-BSALL": [RERUN_PRODUCTION, make_food_row(8)],
        "r1-SSP1-REF-BSALL": [make_food_row(5)],
        "r1-SSP2-REF-BASE": [BASE_AREA],
        "r1-SSP2-NA-BASE": [BASE_INCOME],
    },
}


@pytest.fixture(scope="module")
def profiles(spark):
    return load_profiles(spark, list(PRESETS))


@pytest.mark.parametrize("preset", PRESETS)
def test_preset_produces_expected_rows(spark, profiles, preset):
    model = "LANDMODEL_SOC" if preset == "soc" else "LANDMODEL"
    expected = [
        (model, scenario, *row)
        for scenario, rows in EXPECTED[preset].items()
        for row in rows
    ]
    assert_same_rows(
        build_report(create_raw_facts_df(spark, FACTS), profiles[preset]), expected
    )


def test_units_affect_aggregation_but_not_gas_variable_mapping(spark, profiles):
    facts = [
        make_fact("FRTIN", "t/ha", 1),
        make_fact("LAND2", "1000 ha", 2, item_ag="1.1.AnnualCrp"),
        make_fact("LAND2", None, 3, item_ag="1.3.OthCrpLnd"),
        make_fact("CH4", "Mt N2O/yr", -4000),
    ]
    report_df = build_report(create_raw_facts_df(spark, facts), profiles["standard"])
    expected = [
        ("FRTIN", "t/ha", 1),
        ("LAND", "1000 ha", 2),
        ("LAND", None, 3),
        ("ECH4", "ktN2O", -4),
    ]
    assert_same_rows(report_df.select("variable", "unit", "value"), expected)


def test_dropping_member_does_not_change_total(spark, profiles):
    profile = replace(
        profiles["standard"], drop_variable=["FRTIN"], drop_item=["1.1.AnnualCrp"]
    )
    report_df = build_report(create_raw_facts_df(spark, FACTS), profile)
    totals_df = report_df.where("variable IN ('FRTIN', 'FRTN') OR item = 'CRP'")
    assert_same_rows(
        totals_df.select("variable", "value"), [("FRTN", 10), ("LAND", 123)]
    )


def test_gas_divisor_applies_only_to_gas_masses(spark, profiles):
    facts_df = create_raw_facts_df(
        spark, [make_fact("CH4", "Mt CH4/yr", 9), make_fact("ECH4", "Mt CO2eq/yr", 28)]
    )
    report_df = build_report(facts_df, profiles["standard"].with_gas_divisor(0.001))
    assert_same_rows(
        report_df.select("variable", "value"), [("ECH4", 9000), ("ECH4_eq", 28)]
    )


def test_latest_run_is_not_backfilled_from_earlier_runs(spark, profiles):
    facts = [
        make_fact("Prod", value=1, allrun=None),
        make_fact("CONS", value=2, allrun="r10"),
        make_fact("Prod", value=3, allrun=" r9"),
        make_fact("Prod", value=4, allrun=None, allscen2=None),
    ]
    report_df = build_report(
        create_raw_facts_df(spark, facts), profiles["standard"].for_latest_runs()
    )
    assert_same_rows(report_df.select("value"), [(3,), (4,)])


def test_scenarios_are_counted_before_year_filter(spark, tmp_path):
    facts = [
        make_fact(scenyear="1990"),
        make_fact("unknown", allscen3="HPALL"),
        make_fact(allscen3="other"),
    ]
    input_path = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    create_raw_facts_df(spark, facts).write.parquet(input_path)
    assert (
        run_report(spark, input_path, output_dir, preset="comprehensive").scenarios == 1
    )
    assert run_report(spark, input_path, output_dir, preset="baseline").scenarios == 2


def test_rule_join_matches_union_of_extracts(spark, profiles, hostile_dir):
    facts_df = read_facts(spark, hostile_dir)
    extractors = [
        extracts.dry_matter_series,
        extracts.general_indicators,
        extracts.gas_emissions,
        extracts.protein_series,
        extracts.land_noncrop,
        extracts.land_cropland_total,
        extracts.food_total,
        extracts.fertiliser_totals,
    ]
    joined_df = apply_rules(facts_df, profiles["standard"].rulebook).select(
        *FACT_COLUMNS
    )
    assert_same_rows(
        joined_df, union_by_name(*(extract(facts_df) for extract in extractors))
    )


def test_report_is_independent_of_input_order_and_partitioning(
    spark, profiles, hostile_dir
):
    raw_df = read_table(spark, hostile_dir, "output_ag")
    profile = profiles["standard"]
    assert_same_rows(
        build_report(raw_df.repartition(7), profile), build_report(raw_df, profile)
    )
