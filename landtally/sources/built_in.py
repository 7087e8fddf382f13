"""Rows of the built-in settings tables, derived from the vocabulary."""

from collections.abc import Iterator

from landtally import vocabulary as codes
from landtally.schema import exclude_columns


def _make_rule(
    name: str,
    variables: tuple[str, str],
    items: tuple[str | None, str | None] = (None, None),
    unit_map: str | None = None,
    any_unit: bool = False,
    divisor: float = 1.0,
    summed: bool = False,
) -> tuple:
    (src_var, dst_var), (src_item, dst_item) = variables, items
    in_legacy = src_var not in codes.NOT_IN_LEGACY
    return (
        name,
        src_var,
        src_item,
        any_unit,
        unit_map,
        dst_var,
        dst_item,
        divisor,
        summed,
        in_legacy,
    )


def _unnumbered_rules() -> Iterator[tuple]:
    for variables in codes.DRY_MATTER_VARIABLES.items():
        yield _make_rule("dry_matter", variables, unit_map="dry_matter")
    for variables in codes.GENERAL_VARIABLES.items():
        yield _make_rule("general", variables, unit_map="general")
    for variables in codes.GAS_VARIABLES.items():
        yield _make_rule(
            "gas", variables, unit_map="gas", any_unit=True, divisor=codes.GAS_DIVISOR
        )
    for variables in codes.PROTEIN_SUPPLY_VARIABLES.items():
        yield _make_rule("protein_supply", variables, unit_map="protein")
    for variables in codes.PROTEIN_INTAKE_VARIABLES.items():
        yield _make_rule("protein_intake", variables, unit_map="protein")
    land_variables = (codes.LAND_SOURCE_VARIABLE, codes.LAND_VARIABLE)
    for items in codes.NONCROP_LAND_ITEMS.items():
        yield _make_rule("noncrop_land", land_variables, items, any_unit=True)
    for items in codes.CROPLAND_ITEMS.items():
        yield _make_rule("cropland", land_variables, items, any_unit=True, summed=True)
    for name, (total_var, component_vars) in codes.MASS_TOTALS.items():
        for component_var in component_vars:
            yield _make_rule(
                name, (component_var, total_var), unit_map="mass", summed=True
            )


def _report_rules() -> list[tuple]:
    return [
        (rule_id, *rule) for rule_id, rule in enumerate(_unnumbered_rules(), start=1)
    ]


def _unit_maps() -> list[tuple]:
    unit_maps = {
        "dry_matter": codes.DRY_MATTER_UNITS,
        "general": codes.GENERAL_UNITS,
        "gas": codes.GAS_UNITS,
        "protein": codes.PROTEIN_UNITS,
        "mass": {codes.MASS_UNIT: codes.MASS_UNIT},
    }
    return [
        (name, *unit_pair)
        for name, units in unit_maps.items()
        for unit_pair in units.items()
    ]


def _report_filters() -> list[tuple]:
    defaults = {"drop_item": codes.DROPPED_ITEMS, "drop_region": codes.EXCLUDED_REGIONS}
    presets = {
        "standard": defaults,
        "comprehensive": {**defaults, "keep_scenario": codes.COMPREHENSIVE_SCENARIOS},
        "baseline": defaults,
        "soc": {**defaults, "keep_scenario": codes.SOIL_CARBON_SCENARIOS},
        "legacy": {
            name: exclude_columns(values, *codes.LEGACY_RETAINED_REGIONS)
            for name, values in defaults.items()
        },
    }
    return [
        (preset, name, code)
        for preset, filters in presets.items()
        for name, values in filters.items()
        for code in values
    ]


BUILT_IN_ROWS = {
    "report_rules": _report_rules(),
    "unit_maps": _unit_maps(),
    "report_filters": _report_filters(),
}
