"""Compute land-use shares and balance the areas of reported land classes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from landtally.operators.filters import filter_matching
from landtally.operators.joins import null_safe_join, materialize_lookup
from landtally.operators.means import pivot_codes
from landtally.storage.workspace import checkpoint
from landtally.vocabulary import LAND_VARIABLE, REPORTED_LAND_CLASSES, TOTAL_ITEM, WORLD

MAX_IN_TASK_MATRIX_ROWS = 10_000

_REGION_KEY = ("model", "scenario", "region", "unit")
_MATRIX_KEY = ("model", "scenario", "unit", "year")


def land_use_shares(reports: DataFrame) -> DataFrame:
    """Compute each land class's share of all reported classes, along with its first-year share."""
    non_null_areas = array_compact("areas")
    total = aggregate(non_null_areas, lit(0.0), lambda so_far, area: so_far + area)
    year_window = Window.partitionBy(*_REGION_KEY, "item").orderBy("year")
    return (
        _pivot_land_items(reports, REPORTED_LAND_CLASSES)
        .withColumn("areas", array(*REPORTED_LAND_CLASSES))
        .withColumns({"classes": size(non_null_areas).cast("long"), "total": total})
        .unpivot(
            [*_REGION_KEY, "year", "classes", "total"],
            REPORTED_LAND_CLASSES,
            "item",
            "area",
        )
        .where(isnotnull("area"))
        .withColumn("share", when(col("total") > 0, col("area") / col("total")))
        .select(*_REGION_KEY, "item", "year", "area", "classes", "share")
        .withColumn("first_share", first("share").over(year_window))
    )


def balance_land_areas(
    reports: DataFrame,
    iterations: int = 20,
    max_in_task_rows: int = MAX_IN_TASK_MATRIX_ROWS,
) -> DataFrame:
    """Fit each region-by-class area matrix to its marginals by iterative proportional fitting.

    Each iteration scales every class to its world area, then every region to its total land area.
    Only positive areas are included, and classes or regions without a target are not scaled.

    A matrix with up to ``max_in_task_rows`` regions is collected into one row and fitted there.
    Larger matrices stay distributed, and only their class sums are shuffled in each iteration.
    """
    pivoted = _pivot_land_items(
        reports.where(isnotnull("region")), [*REPORTED_LAND_CLASSES, TOTAL_ITEM]
    )
    areas = array(*map(_positive_or_null, REPORTED_LAND_CLASSES))
    row = struct(
        "region",
        _positive_or_null(TOTAL_ITEM).alias("target"),
        areas.alias("areas"),
        areas.alias("fitted"),
    )
    matrix_rows = checkpoint(pivoted.select(*_MATRIX_KEY, row.alias("row")))

    large_keys = (
        matrix_rows.groupBy(*_MATRIX_KEY)
        .count()
        .where(col("count") > max_in_task_rows)
        .select(*_MATRIX_KEY)
    )
    if large_keys.isEmpty():
        fitted = _fit_in_task(matrix_rows, iterations)
    else:
        large_keys = materialize_lookup(large_keys)
        fitted = _fit_in_task(
            null_safe_join(matrix_rows, large_keys, _MATRIX_KEY, "left_anti"),
            iterations,
        ).unionByName(
            _fit_across_tasks(
                null_safe_join(matrix_rows, large_keys, _MATRIX_KEY, "left_semi"),
                iterations,
            )
        )

    cells = arrays_zip(
        lit(list(REPORTED_LAND_CLASSES)).alias("item"),
        col("row.areas").alias("area"),
        col("row.fitted").alias("balanced_area"),
    )
    return fitted.select(*_MATRIX_KEY, "row.region", inline(cells)).where(
        isnotnull("area")
    )


def _pivot_land_items(reports: DataFrame, items: Sequence[str]) -> DataFrame:
    """Pivot to one row per region key and year, with one column per land item."""
    land = filter_matching(reports, variable=LAND_VARIABLE).where(isnotnull("year"))
    return pivot_codes(
        land, [*_REGION_KEY, "year"], "item", {item: item for item in items}
    )


def _positive_or_null(column: str) -> Column:
    return when(col(column) > 0, col(column))


def _is_world() -> Column:
    return col("row.region") == WORLD


def _class_targets() -> Column:
    """Return an aggregate expression for each class's world area, null where it is missing."""
    world_areas = when(_is_world(), col("row.areas"))
    return array(
        *(F.max(world_areas[index]) for index in range(len(REPORTED_LAND_CLASSES)))
    )


def _add_area(so_far: Column, area: Column) -> Column:
    return so_far + coalesce(area, lit(0.0))


def _scale_factor(target: Column, current: Column) -> Column:
    return coalesce(try_divide(target, current), lit(1.0))


def _scale_row(row: Column, class_factors: Column) -> Column:
    """Run one iteration for a region: apply the class factors, then scale to its target total."""
    scaled = zip_with(row["fitted"], class_factors, lambda area, factor: area * factor)

    def scale_to_target(total: Column) -> Column:
        return transform(
            scaled, lambda area: area * _scale_factor(row["target"], total)
        )

    return row.withField(
        "fitted", aggregate(scaled, lit(0.0), _add_area, scale_to_target)
    )


def _fit_in_task(matrix_rows: DataFrame, iterations: int) -> DataFrame:
    def run_iteration(regions: Column, _: Column) -> Column:
        def scale_regions(class_sums: Column) -> Column:
            factors = zip_with("targets", class_sums, _scale_factor)
            return transform(regions, lambda row: _scale_row(row, factors))

        zeros = array_repeat(lit(0.0), len(REPORTED_LAND_CLASSES))
        return aggregate(
            regions,
            zeros,
            lambda acc, row: zip_with(acc, row["fitted"], _add_area),
            scale_regions,
        )

    matrices = matrix_rows.groupBy(*_MATRIX_KEY).agg(
        _class_targets().alias("targets"),
        collect_list(when(~_is_world(), col("row"))).alias("regions"),
    )
    fitted = aggregate(array_repeat(lit(0), iterations), "regions", run_iteration)
    return matrices.select(*_MATRIX_KEY, explode(fitted).alias("row"))


def _fit_across_tasks(matrix_rows: DataFrame, iterations: int) -> DataFrame:
    """Fit distributed matrices, keeping only the cumulative class factors between iterations.

    Scaling a region to its target cancels its earlier row scalings, so the cumulative factors and
    the original areas fully determine the state after any iteration.
    """
    regional_areas = when(~_is_world(), col("row.fitted"))
    class_sums = array(
        *(F.sum(regional_areas[index]) for index in range(len(REPORTED_LAND_CLASSES)))
    )
    step_factors = zip_with(_class_targets(), class_sums, _scale_factor)
    cumulative_factors = zip_with(
        "factors", step_factors, lambda so_far, factor: so_far * factor
    )

    original = checkpoint(matrix_rows)
    fitted = original.withColumn(
        "factors", array_repeat(lit(1.0), len(REPORTED_LAND_CLASSES))
    )
    for _ in range(iterations):
        updated_factors = fitted.groupBy(*_MATRIX_KEY, "factors").agg(
            cumulative_factors.alias("product")
        )
        factors = materialize_lookup(
            updated_factors.select(*_MATRIX_KEY, col("product").alias("factors"))
        )
        fitted = null_safe_join(original, factors, _MATRIX_KEY).withColumn(
            "row", _scale_row(col("row"), col("factors"))
        )
    return fitted.where(~_is_world()).drop("factors")
