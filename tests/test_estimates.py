"""Tests comparing sketches with exact results, and both land matrix fitting paths with NumPy."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import isfinite

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from landtally.analysis.land import balance_land_areas
from landtally.analysis.sketches import estimate_series_counts, estimate_value_ranges
from landtally.sources.tables import read_table
from landtally.vocabulary import REPORTED_LAND_CLASSES
from tests.support import assert_same_rows, make_fact, report_row, reports


@pytest.fixture(params=["model output", "hostile"])
def raw(request, spark, data_root, hostile_dir):
    data_dir = hostile_dir if request.param == "hostile" else str(data_root / "sf0.01")
    return read_table(spark, data_dir, "output_ag").repartition(5)


def collect_trimmed_rows(raw_df):
    return [
        [x.strip(" \t\r\n") if isinstance(x, str) else x for x in row]
        for row in raw_df.collect()
    ]


def test_approx_series_and_run_counts_are_within_five_percent(raw):
    groups = defaultdict(list)
    for run, variable, unit, *series, _, _ in collect_trimmed_rows(raw):
        groups[variable, unit].append((run, tuple(series)))
    estimates = estimate_series_counts(raw).collect()
    assert len(estimates) == len(groups)
    for variable, unit, fact_rows, approx_series, approx_runs in estimates:
        runs, series = zip(*groups[variable, unit])
        assert fact_rows == len(runs)
        assert approx_series == pytest.approx(len(set(series)), rel=0.05, abs=2)
        assert approx_runs == pytest.approx(len(set(runs) - {None}), rel=0.05, abs=2)


def test_duplicate_facts_do_not_change_estimates_for_large_group(spark):
    columns = {name: lit(value) for name, value in make_fact().items()}
    columns |= {
        "item_ag": col("id").cast("string"),
        "allrun": (col("id") % 900).cast("string"),
    }
    raw_df = spark.range(200_000, numPartitions=1).withColumns(columns)
    original = estimate_series_counts(raw_df).first()
    duplicated = estimate_series_counts(raw_df.union(raw_df).repartition(7)).first()
    assert (
        original.approx_series
        == duplicated.approx_series
        == pytest.approx(200_000, rel=0.05)
    )
    assert (
        original.approx_runs == duplicated.approx_runs == pytest.approx(900, rel=0.05)
    )


def test_percentile_rank_error_is_within_half_a_percent(raw):
    groups = defaultdict(list)
    for _, variable, unit, region, item, *_, value in collect_trimmed_rows(raw):
        if value is not None and isfinite(value) and region not in ("World", "WLD"):
            groups[variable, unit, item].append(value)
    estimates = estimate_value_ranges(raw).collect()
    assert len(estimates) == len(groups)
    for *key, count, min_value, p01, p50, p99, max_value in estimates:
        values = sorted(groups[tuple(key)])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, value in ((0.01, p01), (0.5, p50), (0.99, p99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.mark.parametrize(
    "gather_limit", [100, 5], ids=["gathered", "one matrix spread"]
)
def test_land_matrix_fitting_matches_numpy_reference(spark, gather_limit):
    rng, iterations = np.random.default_rng(3), 4
    rows, expected = [], []
    for scenario, num_regions in (("large", 9), (None, 3)):
        # The last row holds world totals and the last column total land. NaN marks a missing cell.
        matrix = rng.uniform(1, 100, (num_regions + 1, 7))
        matrix[rng.random(matrix.shape) < 0.15] = np.nan
        regions, items = [*map(str, range(num_regions)), "WLD"], [
            *REPORTED_LAND_CLASSES,
            "TOT",
        ]
        rows += [
            report_row(
                area,
                scenario=scenario,
                region=regions[r],
                item=items[c],
                variable="LAND",
            )
            for (r, c), area in np.ndenumerate(matrix)
        ]
        cells = matrix[:-1, :-1].copy()
        for _ in range(iterations):
            cells *= np.nan_to_num(matrix[-1, :-1] / np.nansum(cells, axis=0), nan=1.0)
            cells *= np.nan_to_num(matrix[:-1, -1] / np.nansum(cells, axis=1), nan=1.0)[
                :, None
            ]
        expected += [
            (scenario, regions[r], items[c], matrix[r, c], area)
            for (r, c), area in np.ndenumerate(cells)
            if not np.isnan(area)
        ]
    fitted_df = balance_land_areas(reports(spark, rows), iterations, gather_limit)
    assert_same_rows(fitted_df.drop("model", "unit", "year"), expected)
