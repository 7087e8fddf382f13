"""Column names, keys and schemas for raw facts, cleaned facts and reports.

A *fact* is one numeric value with nine label columns. Raw facts store the year as a string in
``scenyear``; cleaned facts store it in ``year``. A *report* has the eight columns of the shared
reporting template.
"""

from collections.abc import Iterable

SCENARIO_PARTS = ("allscen1", "allscen2", "allscen3")
DIMENSIONS = ("var_id", "var_unit", "anyregion", "item_ag", *SCENARIO_PARTS)

RAW_LABELS = ("allrun", *DIMENSIONS, "scenyear")
RAW_COLUMNS = (*RAW_LABELS, "value")

FACT_KEY = (*DIMENSIONS, "year")
RUN_FACT_KEY = ("allrun", *FACT_KEY)
FACT_COLUMNS = (*FACT_KEY, "value")

SUBMISSION_KEY = ("model", "scenario")
SERIES_KEY = ("model", "scenario", "region", "item", "variable", "unit")
REPORT_KEY = ("model", "scenario", "region", "item", "variable", "year", "unit")
REPORT_COLUMNS = (*REPORT_KEY, "value")


def build_label_schema(labels: Iterable[str]) -> str:
    """Build a DDL schema with a string column per label, followed by a double ``value`` column."""
    return ", ".join([*(f"{label} string" for label in labels), "value double"])


RAW_SCHEMA = build_label_schema(RAW_LABELS)
REPORT_SCHEMA = (
    "model string, scenario string, region string, item string, variable string, "
    "year int, unit string, value double"
)
DELIVERY_SCHEMA = (
    "delivery_id bigint, computed_at timestamp_ntz, received_at timestamp_ntz, "
    f"{RAW_SCHEMA}, withdrawn boolean"
)


def exclude_columns(columns: Iterable[str], *excluded: str) -> tuple[str, ...]:
    """Return ``columns`` without the ``excluded`` ones, preserving order."""
    return tuple(column for column in columns if column not in excluded)
