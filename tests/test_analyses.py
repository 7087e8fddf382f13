"""Tests for quality checks and analyses on small inputs with hand-computed expected results."""

import pytest
from pyspark.sql.functions import lit

from landtally.analysis import (
    comparisons,
    emissions,
    groupings,
    intercomparison,
    series,
)
from landtally.quality import balances, identities, repeats
from landtally.quality.series import find_missing_years, find_series_spikes
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    create_cleaned_facts_df,
    make_fact,
    report_row,
    reports,
)


def create_series_df(spark, *points):
    return reports(spark, [report_row(value, year=year) for year, value in points])


def make_emissions_fact(year, value, **labels):
    return make_fact("EMIS", "Mt CO2eq/yr", value, scenyear=str(year), **labels)


def test_interpolation_uses_off_grid_years_and_does_not_extrapolate(spark):
    series_df = create_series_df(
        spark, (1998, 0.0), (2010, 10.0), (2010, 14.0), (2015, NAN), (2018, 4.0)
    )
    assert_same_rows(
        series.interpolate_years(series_df).select("year", "value", "interpolated"),
        [(2000, 2.0, True), (2005, 7.0, True), (2010, 12.0, False), (2015, 7.0, True)],
    )


def test_growth_factor_requires_two_positive_values(spark):
    growth_df = series.compute_series_growth(
        create_series_df(spark, (2018, 1.0), (2020, 4.0), (2030, -2.0))
    )
    assert_same_rows(
        growth_df.select("year", "index_2020", "previous_year", "growth_factor"),
        [(2018, 25.0, None, None), (2020, 100.0, 2018, 2.0), (2030, -50.0, 2020, None)],
    )


def test_constant_series_with_duplicates_has_exactly_zero_slope(spark):
    series_df = create_series_df(
        spark, (2000, 0.1), *[(2010, 0.1)] * 3, (2030, 0.1), (2040, INF)
    )
    assert tuple(series.fit_series_trends(series_df).first())[-4:] == (
        3,
        0.0,
        0.1,
        None,
    )


def test_emissions_accumulate_across_gaps(spark):
    facts = [
        make_emissions_fact(2010, 99.0),
        make_emissions_fact(2025, 10.0),
        make_emissions_fact(2030, 20.0),
        make_emissions_fact(2050, -40.0),
    ]
    cumulative_df = emissions.cumulative_emissions(
        create_cleaned_facts_df(spark, facts)
    )
    assert_same_rows(
        cumulative_df.select("year", "since_year", "cumulative"),
        [(2025, 2025, 0.0), (2030, 2025, 75.0), (2050, 2025, -125.0)],
    )


def test_decomposition_attributes_emission_change_to_changed_driver(spark):
    values_by_year = {
        2020: (1, 10, 100),
        2030: (2, 20, 200),
        2040: (1, 10, 40),
        2050: (1, 30, 300),
    }
    facts = []
    for year, (population, gdp, total_emissions) in values_by_year.items():
        labels = {"item_ag": "TOT", "scenyear": str(year)}
        facts += [
            make_fact("POPT", "Mln pers", population, **labels),
            make_fact("GDPT", "Bn USD 2005", gdp, **labels),
            make_fact("EMIS", "Mt CO2eq/yr", total_emissions, **labels),
        ]
    decomposed_df = emissions.decompose_emissions(create_cleaned_facts_df(spark, facts))
    assert_same_rows(
        decomposed_df.select(
            "year", "change", "from_population", "from_affluence", "from_intensity"
        ),
        [(2030, 100, 100, 0, 0), (2040, -60, 0, 0, -60), (2050, 200, 0, 200, 0)],
    )


def test_harmonised_series_match_in_base_year_and_converge_to_original_values(spark):
    rows = [report_row(10.0, year=year) for year in (2010, 2020, 2050, 2090)]
    rows += [
        report_row(30.0, year=2020, model="OTHER"),
        report_row(7.0, year=2020, item="alone"),
    ]
    harmonised_df = intercomparison.harmonise_to_base_year(reports(spark, rows))
    assert_same_rows(
        harmonised_df.select("year", "harmonised"),
        [(2010, 20), (2020, 20), (2050, 15), (2090, 10), (2020, 20), (2020, 7)],
    )


def test_models_are_compared_with_their_own_baseline(spark):
    rows = []
    for model, baseline, value in (
        ("a", 1.0, 2.0),
        ("b", 100.0, 101.0),
        ("c", 500.0, 400.0),
    ):
        rows += [report_row(baseline, model=model, scenario="SSP2-REF-BASE")]
        rows += [report_row(value, model=model)]
    agreement_df = intercomparison.compute_model_agreement(reports(spark, rows))
    assert_same_rows(
        agreement_df.select("higher", "lower", "same", "agreement"), [(2, 1, 0, 2 / 3)]
    )


def test_effect_ranking_breaks_ties_by_region_nulls_first(spark):
    effects = {"WLD": 9.0, "b": -2.0, "B": 2.0, None: 2.0, "c": 3.0, "unmoved": 0.0}
    rows = [
        report_row(5.0, region=region, scenario="SSP2-REF-BASE") for region in effects
    ]
    rows += [
        report_row(5.0 + effect, region=region) for region, effect in effects.items()
    ]
    ranked_df = comparisons.largest_scenario_effects(reports(spark, rows), year=2010)
    assert_same_rows(
        ranked_df.select("place", "region"), enumerate(["c", None, "B", "b"], start=1)
    )


def test_group_yields_are_weighted_by_positive_area(spark):
    facts = []
    for region, crop_yield, area in (
        ("a", 2.0, 30.0),
        ("b", 6.0, 10.0),
        ("c", 99.0, 0.0),
    ):
        facts += [make_fact("YILD", "t/ha", crop_yield, anyregion=region)]
        facts += [make_fact("Area", "1000 ha", area, anyregion=region)]
    yields_df = groupings.compute_weighted_group_yields(
        create_cleaned_facts_df(spark, facts), dict.fromkeys("abc", "G")
    )
    assert_same_rows(
        yields_df.select("region_group", "regions", "mean_yield"), [("G", 2, 3.0)]
    )


def test_spike_detection_excludes_first_and_last_year(spark):
    values = [1000.0, 2.0, 2.0, -21.0, 2.0, 20.0, 2.0, 0.1, 2.0]
    facts = [
        make_emissions_fact(2000 + offset, value) for offset, value in enumerate(values)
    ]
    spikes_df = find_series_spikes(create_cleaned_facts_df(spark, facts))
    assert_same_rows(
        spikes_df.select("value", "kind"), [(-21.0, "spike"), (0.1, "dip")]
    )


def test_missing_years_are_relative_to_other_series_in_submission(spark):
    rows = [
        report_row(year=year, item="whole")
        for year in (2000, 2010, 2015, 2020, 2030, 2100)
    ]
    rows += [report_row(year=2010), report_row(None, year=2020), report_row(year=2030)]
    gaps_df = find_missing_years(reports(spark, rows)).select("year", "gap_kind")
    assert_same_rows(gaps_df, [(2000, "before"), (2020, "inside"), (2100, "after")])


def test_world_total_reconciles_including_unreported_regions(spark):
    values = {"World": 10.0, "EUR": 6.0, "ROW": 3.0, "CHE": 1.0, None: 50.0}
    facts_df = create_cleaned_facts_df(
        spark,
        [
            make_emissions_fact(2020, x, anyregion=region)
            for region, x in values.items()
        ],
    )
    assert tuple(balances.world_total_check(facts_df).first())[-5:] == (
        10.0,
        3,
        10.0,
        6.0,
        True,
    )


def test_accounting_identity_check_requires_all_terms(spark):
    facts = [make_fact("Prod", "1000 t", 1.0, item_ag="no area")]
    for item, production in (("sound", 6.0), ("off", 8.0)):
        terms = [
            ("Prod", "1000 t", production),
            ("YILD", "t/ha", 2.0),
            ("Area", "1000 ha", 3.0),
        ]
        facts += [make_fact(*term, item_ag=item) for term in terms]
    result_df = identities.accounting_identity_check(
        create_cleaned_facts_df(spark, facts)
    )
    assert_same_rows(result_df, [("r1", "production", 2, 1, 0.25)])


@pytest.mark.parametrize("first_hash_collides", [False, True])
def test_identical_runs_use_multiset_equality(spark, monkeypatch, first_hash_collides):
    values_by_run = {
        "a": [0.0, NAN, None, None],
        "B": [None, -0.0, None, NAN],
        "other repeats": [0.0, NAN, NAN, None],
        None: [0.0, NAN, None, None],
    }
    facts = [
        make_fact(value=x, allrun=run, allscen3=run)
        for run, values in values_by_run.items()
        for x in values
    ]
    match_by_hash = repeats._runs_sharing_a_hash

    def match_by_colliding_hash(df, seed):
        return match_by_hash(df if seed else df.withColumn("value", lit(0.0)), seed)

    if first_hash_collides:
        monkeypatch.setattr(repeats, "_runs_sharing_a_hash", match_by_colliding_hash)
    identical_runs_df = repeats.find_identical_runs(
        create_cleaned_facts_df(spark, facts)
    )
    assert_same_rows(identical_runs_df, [("a", "B", 2, 4), ("B", "B", 2, 4)])
