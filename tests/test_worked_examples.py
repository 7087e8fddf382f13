"""Tests that compare query output with hand-computed results on synthetic edge-case data."""

from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from landtally.analysis.infilling import infill_reports
from landtally.catalog import QUERIES
from landtally.quality.history import validate_against_history
from landtally.sources.settings import SETTINGS_TABLES, read_settings_table
from landtally.sources.tables import SCHEMAS
from landtally.vocabulary import CROPLAND_ITEMS
from tests.support import (
    INF,
    NAN,
    NBSP,
    ZERO_WIDTH,
    to_arrow_table,
    assert_same_rows,
    make_fact,
    report_row,
    reports,
    table,
)

SCENARIO_NAME = "SSP2-REF-BSALL"
CO2_UNIT = "Mt CO2eq/yr"


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a query on the given tables and the built-in settings."""
    settings = {
        name: read_settings_table(spark, name).collect() for name in SETTINGS_TABLES
    }

    def run_query(query_name, columns, facts=(), **tables):
        input_dir = tmp_path_factory.mktemp(query_name)
        for table_name, rows in {**settings, "output_ag": facts, **tables}.items():
            pq.write_table(
                to_arrow_table(rows, SCHEMAS[table_name]),
                input_dir / f"{table_name}.parquet",
            )
        return QUERIES[query_name](spark, str(input_dir)).select(*columns.split())

    return run_query


def legacy(*facts):
    return [(row["allrun"], "x", *list(row.values())[1:]) for row in facts]


def test_summarise_unmatched_facts(run):
    facts = [
        make_fact(),
        *(
            make_fact("prod ", allrun=run_name)
            for run_name in ("r1", " r1", "r2", None)
        ),
        make_fact(None, None),
        make_fact("LAND2", "any", item_ag=None),
        make_fact("Prod", None),
        make_fact("CH4", None),
    ]
    assert_same_rows(
        run("unmatched_facts", "*", facts),
        [
            ("prod", "1000 t", "variable", 4, 2),
            (None, None, "variable", 1, 1),
            ("LAND2", "any", "item", 1, 1),
            ("Prod", None, "unit", 1, 1),
        ],
    )


def test_count_fact_outcomes_uses_first_matching_outcome(run):
    facts = [
        make_fact("unknown", scenyear="2015", anyregion="ROW", item_ag="CER"),
        *[make_fact(scenyear="y2010", anyregion="ROW", item_ag="CER")] * 2,
        *[make_fact(anyregion="ROW", item_ag="CER")] * 3,
        *[make_fact(item_ag="CER")] * 4,
        make_fact(
            "FRTIN", allrun=None, anyregion=None, item_ag=None, scenyear="2010.9"
        ),
    ]
    expected = [("r1", 10, 1, 2, 3, 4, 0), (None, 1, 0, 0, 0, 0, 1)]
    assert_same_rows(run("fact_fate_ledger", "*", facts), expected)


def test_rule_coverage(run):
    facts = [
        make_fact("FRTIN", value=None),
        make_fact("CH4", "odd", NAN),
        make_fact("unknown", allrun=None),
    ]
    result_rows = run(
        "rule_coverage", "allrun dst_var fact_rows null_values null_units", facts
    ).collect()
    assert len(result_rows) == 2 * 68
    assert_same_rows(
        [row for row in result_rows if any(row[2:])],
        [("r1", "FRTIN", 1, 1, 0), ("r1", "FRTN", 1, 1, 0), ("r1", "ECH4", 1, 0, 1)],
    )


def test_duplicate_report_keys(run):
    facts = [make_fact(value=x, item_ag=None) for x in (2.0, -1.0, None, INF)]
    facts += [make_fact("CONS", value=NAN)] * 2 + [
        make_fact("food"),
        make_fact("food", allrun="r2"),
        make_fact(),
    ]
    assert_same_rows(
        run("duplicate_report_keys", "*", facts),
        [
            (SCENARIO_NAME, "EUR", None, "Prod", 2010, "1000 t", 4, 1, -1.0, 2.0),
            (SCENARIO_NAME, "EUR", "WHT", "CONS", 2010, "1000 t", 2, 0, None, None),
        ],
    )


def test_suspect_totals(run):
    items = ["sound", "lacking", "twice", "mixed", "void"]
    facts = [make_fact("food", item_ag=item) for item in items] + [
        make_fact("WAST", item_ag="sound"),
        *[make_fact("WAST", item_ag="twice")] * 2,
        make_fact("WAST", item_ag="mixed", allrun=None),
        make_fact("WAST", item_ag="void", value=None),
    ]
    columns = (
        "item_ag value members_expected members_found source_rows runs null_values"
    )
    assert_same_rows(
        run("suspect_totals", columns, facts),
        [
            ("lacking", 1.0, 2, 1, 1, 1, 0),
            ("twice", 3.0, 2, 2, 3, 1, 0),
            ("mixed", 2.0, 2, 2, 2, 2, 0),
            ("void", None, 2, 2, 2, 1, 1),
        ],
    )


def test_find_label_variants(run):
    items = [
        "WHT",
        "WHT",
        " WHT",
        f"WHT{NBSP}",
        "wht",
        f"WHT{ZERO_WIDTH}",
        "ric",
        "RIC",
        "É",
        "é",
    ]
    assert_same_rows(
        run(
            "label_spellings", "*", [make_fact(item_ag=item) for item in [*items, None]]
        ),
        [
            ("item_ag", " WHT", "WHT", 1, "ascii_trim"),
            ("item_ag", f"WHT{NBSP}", "WHT", 1, "unicode_trim"),
            ("item_ag", "wht", "WHT", 1, "manual"),
            ("item_ag", "ric", "RIC", 1, "manual"),
        ],
    )


def test_find_scenario_label_collisions(run):
    scenario_labels = [("a-b", "c", "d"), ("a-b", "c", " d"), ("a", "b", "c-d")]
    scenario_labels += [("p", "q", None), ("p", "q", f"NA{NBSP}")]
    facts = [
        make_fact(allscen1=a, allscen2=b, allscen3=c) for a, b, c in scenario_labels
    ]
    assert_same_rows(
        run("scenario_label_collisions", "*", facts),
        [
            ("joined", "a-b", "c", "d", "a-b-c-d", 2, 2),
            ("joined", "a", "b", "c-d", "a-b-c-d", 2, 1),
            ("variant", "p", "q", None, "NA", 2, 1),
            ("variant", "p", "q", "NA", "NA", 2, 1),
        ],
    )


def test_land_balance_check_at_tolerance_boundary(run):
    land_classes = [
        *CROPLAND_ITEMS,
        "1.2.2.PlantationEnerCrp",
        "2.Grassland",
        "3.Forest",
    ]
    land_classes += ["4.OthNatLand", "5.OthLand"]

    def make_land_facts(region, *areas):
        item_areas = zip(["0.TotLand", *land_classes], areas)
        return [
            make_fact("LAND2", "ha", area, anyregion=region, item_ag=item)
            for item, area in item_areas
        ]

    facts = make_land_facts("edge", 1000, *[125] * 7, 126) + make_land_facts(
        "over", 1000, *[125] * 7, 126.5
    )
    facts += (
        make_land_facts("gap", 875, *[125] * 7, NAN)
        + make_land_facts(None, 5)
        + make_land_facts("no total", None, 1)
    )
    assert_same_rows(
        run(
            "land_balance_check",
            "anyregion total_area classes class_area status",
            facts,
        ),
        [
            ("edge", 1000, 8, 1001, "balanced"),
            ("over", 1000, 8, 1001.5, "unbalanced"),
            ("gap", 875, 7, 875, "incomplete"),
            (None, 5, 0, 0, "incomplete"),
        ],
    )


def test_market_balance_check_at_tolerance_boundary(run):
    def make_flow_facts(item, **flows):
        return [
            make_fact(flow, value=value, item_ag=item) for flow, value in flows.items()
        ]

    facts = make_flow_facts("edge", Prod=1000, CONS=999) + make_flow_facts(
        "over", Prod=1000, CONS=998.5
    )
    facts += make_flow_facts(
        "traded", Prod=5, IMPO=3, CONS=6, EXPO=2
    ) + make_flow_facts("unused", Prod=5, EXPO=1)
    facts += make_flow_facts(None, Prod=2, CONS=1, EXPO=INF) + make_flow_facts(
        None, Prod=4
    )
    result_df = run("market_balance_check", "item_ag supply demand", facts)
    assert_same_rows(result_df, [("over", 1000, 998.5), (None, 3, 1)])


def test_emission_scale_check(run):
    def make_gas_facts(gas, item, mass, co2_equivalent):
        measures = [(gas, f"Mt {gas}/yr", mass), (f"E{gas}", CO2_UNIT, co2_equivalent)]
        return [make_fact(*measure, item_ag=item, allrun=None) for measure in measures]

    facts = (
        make_gas_facts("CH4", "a", 2, 1)
        + make_gas_facts("CH4", None, 2, 3)
        + make_gas_facts("CH4", "b", 0, 1)
    )
    facts += make_gas_facts("N2O", "a", 1000, 250) + make_gas_facts(
        "N2O", "b", -1, -300
    )
    expected = [(None, "CH4", 2, 1.0, "Mt"), (None, "N2O", 1, 0.25, "kt")]
    assert_same_rows(run("emission_scale_check", "*", facts), expected)


def test_legacy_migration_diff(run):
    legacy_rows = legacy(
        make_fact(),
        make_fact(anyregion="RestOfWorld"),
        make_fact(scenyear="2040.0", item_ag=None),
        make_fact(anyregion="CHE"),
        make_fact("food"),
        make_fact("food", allrun="r2"),
        make_fact("ABII"),
    )
    assert_same_rows(
        run("legacy_migration_diff", "*", output_legacy=legacy_rows),
        [
            ("RestOfWLD", "WHT", "Prod", 2010, 1, 0),
            ("RestOfWorld", "WHT", "Prod", 2010, 0, 1),
            ("EUR", None, "Prod", 2040, 0, 1),
            ("CHE", "WHT", "Prod", 2010, 1, 0),
            ("EUR", "WHT", "FOOD", 2010, 2, 1),
            ("EUR", "WHT", "ABII", 2010, 0, 1),
        ],
    )


def test_report_revision_diff_at_tolerance_boundary(run):
    new_values = {"edge": 101, "over": 101.5, "zero": 0, "voided": NAN, None: 1}
    old_values = {"edge": 100, "over": 100, "zero": 0, "voided": 7}
    facts = [make_fact(value=x, item_ag=item) for item, x in new_values.items()] + [
        make_fact(allscen3="fresh")
    ]
    published = [
        report_row(x, scenario=SCENARIO_NAME, item=item)
        for item, x in old_values.items()
    ]
    published += [
        report_row(scenario="retired"),
        report_row(scenario=SCENARIO_NAME, model="OTHER"),
    ]
    columns = "item old_value new_value status"
    assert_same_rows(
        run("report_revision_diff", columns, facts, published_reports=published),
        [
            ("over", 100, 101.5, "changed"),
            ("voided", 7, None, "removed"),
            (None, None, 1, "added"),
        ],
    )


def test_compare_scenarios_to_baseline(run):
    facts = [
        make_fact(value=1, allscen3="BASE", item_ag=None),
        make_fact(value=3, allscen3="BASE", item_ag=None, allrun="r2"),
        make_fact(value=0, allscen3="BASE"),
        make_fact(value=5, allscen3=None, item_ag=None),
        make_fact(value=6),
        make_fact(value=7, item_ag="RIC"),
    ]
    assert_same_rows(
        run("scenario_vs_baseline", "allscen3 item_ag value base_value ratio", facts),
        [
            (None, None, 5, 2, 2.5),
            ("BSALL", "WHT", 6, 0, None),
            ("BSALL", "RIC", 7, None, None),
        ],
    )


def test_compute_ensemble_spread_counts_rerun_scenario_once(run):
    facts = [
        make_fact(value=5),
        make_fact(value=15, allrun="r2"),
        make_fact(value=0, allscen1=None),
    ]
    facts += [
        make_fact(value=30, allscen2="TAX"),
        make_fact(value=NAN, allscen2="void"),
    ]
    facts += [make_fact("CONS", value=4)]
    assert_same_rows(
        run(
            "ensemble_spread", "var_id scenarios min_value p05 p50 p95 max_value", facts
        ),
        [("Prod", 3, 0, 1, 10, 28, 30), ("CONS", 1, 4, 4, 4, 4, 4)],
    )


def test_compare_models_to_median(run):
    entries = [("A", None, 1), ("A", None, 3), ("B", None, 6), (None, None, 99)]
    entries += [
        ("A", "net", -1),
        ("B", "net", 1),
        ("A", "alone", 1),
        ("B", "alone", INF),
    ]
    published = [report_row(x, model=model, item=item) for model, item, x in entries]
    columns = "model item value models median_value ratio"
    assert_same_rows(
        run("model_comparison", columns, published_reports=published),
        [
            ("A", None, 2, 2, 4, 0.5),
            ("B", None, 6, 2, 4, 1.5),
            ("A", "net", -1, 2, 0, None),
            ("B", "net", 1, 2, 0, None),
        ],
    )


def test_compute_land_use_shares(run):
    areas = [("CRP", 2000, 0), ("CRP", 2010, 1), ("FOR", 2010, 3), ("TOT", 2010, 9)]
    areas += [("FOR", 2020, 2)]
    published = [
        report_row(x, variable="LAND", item=item, year=year) for item, year, x in areas
    ]
    assert_same_rows(
        run(
            "land_use_shares",
            "item year classes share first_share",
            published_reports=published,
        ),
        [
            ("CRP", 2000, 1, None, None),
            ("CRP", 2010, 2, 0.25, None),
            ("FOR", 2010, 2, 0.75, 0.75),
            ("FOR", 2020, 1, 1.0, 0.75),
        ],
    )


def test_aggregate_by_region_group_applies_mapping_once(run):
    values = [
        ("a", 1),
        ("a", 1),
        ("b", 3),
        ("AB", 7),
        ("World", 9),
        (None, 1),
        (None, None),
    ]
    facts = [make_fact(value=x, anyregion=region) for region, x in values] + [
        make_fact("YILD", "t/ha")
    ]
    groups = [("a", "AB"), ("b", "AB"), ("AB", "Rest")]
    assert_same_rows(
        run(
            "regroup_regions",
            "anyregion value source_rows",
            facts,
            region_groups=groups,
        ),
        [("AB", 5, 3), ("Rest", 7, 1), ("WLD", 9, 1), (None, None, 2)],
    )


def test_roll_up_item_tree_ignores_subtotals_and_handles_cycles(run):
    tree = [
        ("WHT", "CER"),
        ("RIC", "CER"),
        ("CER", "CRP"),
        ("SOY", "CRP"),
        ("CRP", None),
    ]
    tree += [("leaf", "x"), ("x", "y"), ("y", "x")]
    values = [("WHT", 1), ("WHT", 2), ("RIC", 4), ("CER", 100), ("SOY", None)]
    values += [("leaf", 8), ("unlisted", 1)]
    facts = [make_fact(value=x, item_ag=item) for item, x in values] + [
        make_fact("YILD", "t/ha")
    ]
    assert_same_rows(
        run("item_tree_rollup", "item_group value leaves", facts, item_tree=tree),
        [("CER", 7, 2), ("CRP", None, 3), ("x", 8, 1), ("y", 8, 1)],
    )


def test_compute_per_capita_series(run):
    populations = [(None, 1), (None, 3), ("empty", 0)]
    facts = [
        make_fact("POPT", "Mln pers", x, item_ag="TOT", anyregion=region)
        for region, x in populations
    ]
    facts += [
        make_fact("food", value=10, anyregion=region)
        for region in (None, "empty", "uncounted")
    ]
    assert_same_rows(
        run(
            "per_capita_series",
            "anyregion value population per_million_people",
            facts + [make_fact()],
        ),
        [(None, 10, 2, 5), ("empty", 10, 0, None), ("uncounted", 10, None, None)],
    )


def test_fit_carbon_price_response(run):
    points_by_region = {
        None: [(0, 8), (0.5, 4), (1, 2), (9, 0)],
        "narrow": [(0, 8), (0.5, 4), (0.99, 2)],
        "few": [(0, 8), (5, 4), (9, -1)],
    }
    facts = [
        make_fact(
            *indicator, value, item_ag="TOT", anyregion=region, allrun=f"r{run_index}"
        )
        for region, points in points_by_region.items()
        for run_index, point in enumerate(points)
        for indicator, value in zip([("CTAX", "USD/tCO2e"), ("EMIS", CO2_UNIT)], point)
    ]
    assert_same_rows(
        run("carbon_price_response", "*", facts), [("SSP2", None, 2010, 3, 8, 0.25)]
    )


def test_report_wide_by_year(run):
    facts = [make_fact(value=x) for x in (1, 1, 4, INF)] + [
        make_fact(value=9, scenyear="2100")
    ]
    facts += [make_fact(scenyear="2015"), make_fact(value=None, item_ag=None)]
    assert_same_rows(
        run("report_wide_by_year", "item y2000 y2010 y2020 y2100 source_rows", facts),
        [("WHT", None, 2, None, 9, 5), (None, None, None, None, None, 1)],
    )


def test_scenario_inventory(run):
    legacy_rows = legacy(
        make_fact("FRTIN"),
        make_fact("FRTON"),
        make_fact(anyregion="ROW"),
        make_fact(allrun=None, scenyear="2010.0"),
        make_fact("ABII", allrun="r3"),
    )
    result_df = run("scenario_inventory", "*", output_legacy=legacy_rows)
    assert_same_rows(
        result_df, [(f"r1-{SCENARIO_NAME}", 4, 3), (f"NA-{SCENARIO_NAME}", 1, 0)]
    )


def test_scenario_counts(run):
    facts = [
        make_fact(allscen3=name)
        for name in ("BSALL", f"BSALL{NBSP}", None, "NA", "base")
    ]
    facts += [
        make_fact(allscen3="BASE", scenyear="1990"),
        make_fact("unknown", allscen3="HPALL"),
    ]
    expected = [("comprehensive", 9, 1, 8), ("baseline", 0, 4, 0), ("soc", 4, 1, 3)]
    assert_same_rows(run("scenario_counts", "*", facts), expected)


def test_merge_export_layouts(run):
    labels = (" r", "v", None, "World", "", "1", "2", "3", "y2010")
    exports = {
        "output_anonymous": [(*labels, None)],
        "output_legacy": [("q", "x", *labels[1:], 2)],
    }
    assert_same_rows(
        run("merge_export_layouts", "*", [(*labels, NAN)] * 2, **exports),
        [
            *[("labelled", *labels, NAN, None)] * 2,
            ("anonymous", *labels, None, None),
            ("legacy", "q", *labels[1:], 2, "x"),
        ],
    )


def test_compute_consumption_emissions(run):
    def make_region_facts(region, item, emissions=None, **flows):
        labels = {"anyregion": region, "item_ag": item}
        flow_facts = [
            make_fact(flow, value=value, **labels) for flow, value in flows.items()
        ]
        return [make_fact("EMIS", CO2_UNIT, emissions, **labels), *flow_facts]

    facts = make_region_facts("A", None, 12, Prod=4, EXPO=1) + make_region_facts(
        "B", None, 5, Prod=1, EXPO=9, IMPO=1
    )
    facts += (
        make_region_facts("C", None, IMPO=3)
        + make_region_facts("D", None, -2, EXPO=1)
        + make_region_facts("E", None, Prod=0)
    )
    facts += make_region_facts("World", None, 15, IMPO=4) + make_region_facts(
        "A", "closed", 6, Prod=2, EXPO=1, IMPO=-1
    )
    facts += make_region_facts("A", "clean", Prod=1, IMPO=1)
    columns = "anyregion item_ag produced exported imported consumed"
    assert_same_rows(
        run("consumption_emissions", columns, facts),
        [
            ("A", None, 12, 3, 0, 9),
            ("B", None, 5, 5, 2, 2),
            ("C", None, 0, 0, 6, 6),
            ("D", None, -2, 0, 0, -2),
            ("A", "closed", 6, 0, 0, 6),
        ],
    )


def test_validate_against_history_at_tolerance_boundary(spark, tmp_path):
    observed = [("a", 2008, 90), ("a", 2012, 110), ("a", 2013, 999), ("a", 2010, NAN)]
    observed += [(None, 2010, 100), ("zero", 2011, 0)]
    history = [("s", "Prod", "1000 t", "EUR", *observation) for observation in observed]
    submitted = [
        report_row(x, item=item) for item, x in [("a", 120), (None, 79), ("zero", 1)]
    ]
    submitted += [report_row(item="unobserved"), report_row(item="a", unit="t")]
    scores_df = validate_against_history(
        reports(spark, submitted),
        table(spark, history, SCHEMAS["observed_history"]),
        str(tmp_path),
    )
    expected = [("1000 t", 4, 3, 2, 0.995), ("t", 1, 0, 0, None)]
    assert_same_rows(scores_df.drop("model", "scenario", "variable"), expected)
    mismatches_df = spark.read.parquet(f"{tmp_path}/history_misses.parquet")
    assert_same_rows(
        mismatches_df, [submitted[1] | {"seen": 100}, submitted[2] | {"seen": 0}]
    )


def test_infill_reports_fills_missing_series_from_nearest_model(spark):
    values_by_model = {
        "own": {"shared": 10},
        "a far": {"shared": 50, None: 1, "rare": 1},
        "near": {"shared": 11, None: 2},
        "tied": {"shared": 11, None: 3},
        "stranger": {"unique": 4},
    }
    published = [
        report_row(x, model=model, item=item)
        for model, values_by_item in values_by_model.items()
        for item, x in values_by_item.items()
    ]
    published += [
        report_row(model=model, region="uncovered") for model in ("near", "tied")
    ]
    result_df = infill_reports(reports(spark, published))
    infilled_df = result_df.where("donor IS NOT NULL").select(
        "model", "item", "value", "donor"
    )
    assert_same_rows(infilled_df, [("own", None, 2, "near")])
    assert result_df.count() == len(published) + 1


def test_decompose_variance_matches_ordinary_least_squares(run):
    def compute_r_squared(values, *factors):
        design = np.column_stack(factors).astype(float)
        return (
            1
            - (values - design @ np.linalg.lstsq(design, values)[0]).var()
            / values.var()
        )

    rng = Random(3)
    grid = list(product("ABCD", "stuvw"))
    designs = [rng.sample(grid, size) for size in (6, 9, 14, 20)]
    designs.append([*product("AB", "st"), *product("CD", "uv")])
    published, expected = [], []
    for year, design in enumerate(designs):
        values = np.array([1e4 + rng.gauss(0, 1) for _ in design])
        for (model, scenario), value in zip(design, values):
            published.append(
                report_row(value, model=model, scenario=scenario, year=year)
            )
        models, scenarios = (
            np.equal.outer(labels, np.unique(labels)) for labels in zip(*design)
        )
        shares = (
            compute_r_squared(values, *factors)
            for factors in ([models], [scenarios], [models, scenarios])
        )
        expected.append(
            (year, len(design), models.shape[1], scenarios.shape[1], *shares)
        )
    near_constant = [
        report_row(1e6, model="A", scenario="s"),
        report_row(1e6 - 1, model="B", scenario="t"),
    ]
    single_model = [
        report_row(year=99, scenario=s, model=m) for m, s in product(["A", None], "st")
    ]
    columns = "year points models scenarios model_share scenario_share joint_share"
    assert_same_rows(
        run(
            "uncertainty_sources",
            columns,
            published_reports=published + near_constant + single_model,
        ),
        [*expected, (2010, 2, 2, 2, None, None, None)],
    )
