"""Load the three settings tables from the built-in defaults or a user-maintained directory.

A settings directory contains ``report_rules``, ``unit_maps`` and ``report_filters``, each as
``<name>.parquet`` or as ``<name>.csv`` with a header row.
"""

import csv
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from landtally.errors import SettingsError
from landtally.functions.labels import Codes
from landtally.operators.rules import Rulebook
from landtally.schema import exclude_columns
from landtally.sources.built_in import BUILT_IN_ROWS
from landtally.sources.tables import SCHEMAS, read_table, table_path
from landtally.storage import files

SETTINGS_TABLES = ("report_rules", "unit_maps", "report_filters")
LIST_NAMES = ("keep_scenario", "drop_item", "drop_region", "drop_variable")

# Up to this many filter entries are inlined as literals in the plan; longer lists use a join.
INLINE_LIST_ROWS = 5_000

_OPTIONAL_COLUMNS = {"report_rules": ("src_item", "unit_map", "dst_item")}


def read_settings_table(
    spark: SparkSession, name: str, folder: str | None = None
) -> DataFrame:
    """Read a settings table from ``folder``, or the built-in table if no folder is given."""
    if folder is None:
        schema = StructType.fromDDL(SCHEMAS[name])
        columns = [list(column) for column in zip(*BUILT_IN_ROWS[name], strict=True)]
        return spark.createDataFrame(pa.table(columns, names=schema.names), schema)
    if files.exists(spark, table_path(folder, name)):
        return read_table(spark, folder, name)
    if files.exists(spark, f"{folder}/{name}.csv"):
        reader = spark.read.schema(SCHEMAS[name]).options(header=True, escape='"')
        return reader.csv(f"{folder}/{name}.csv", enforceSchema=False, mode="FAILFAST")
    raise SettingsError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def read_rulebook(spark: SparkSession, folder: str | None = None) -> Rulebook:
    """Read the rules and unit maps from ``folder``, or the built-in ones if no folder is given."""
    return Rulebook(
        read_settings_table(spark, "report_rules", folder),
        read_settings_table(spark, "unit_maps", folder),
    )


def read_filter_lists(
    spark: SparkSession, presets: Sequence[str], folder: str | None = None
) -> dict[str, dict[str, Codes]]:
    """Return the four filter lists of each preset, keyed by preset and then by list name."""
    filters_df = read_settings_table(spark, "report_filters", folder)
    filters_df = filters_df.where(col("preset").isin(*presets))
    rows = filters_df.take(INLINE_LIST_ROWS + 1)

    def get_codes(preset: str, name: str) -> Codes:
        if len(rows) > INLINE_LIST_ROWS:
            condition = (col("preset") == preset) & (col("list_name") == name)
            return filters_df.where(condition).select("code")
        return sorted(
            {row.code for row in rows if (row.preset, row.list_name) == (preset, name)}
        )

    return {
        preset: {name: get_codes(preset, name) for name in LIST_NAMES}
        for preset in presets
    }


def export_built_in_settings(local_dir: str) -> None:
    """Write the built-in tables as editable CSV files. Fails if any of them already exists."""
    paths = {name: Path(local_dir, f"{name}.csv") for name in SETTINGS_TABLES}
    if any(path.exists() for path in paths.values()):
        raise SettingsError(f"{local_dir} already holds settings")
    Path(local_dir).mkdir(parents=True, exist_ok=True)
    for name, path in paths.items():
        with path.open("x", newline="", encoding="utf-8") as file:
            header = StructType.fromDDL(SCHEMAS[name]).names
            csv.writer(file, lineterminator="\n").writerows(
                [header, *BUILT_IN_ROWS[name]]
            )


def validate_settings(spark: SparkSession, folder: str) -> None:
    """Raise ``SettingsError`` for settings that would silently drop or duplicate report rows."""
    tables = {
        name: read_settings_table(spark, name, folder) for name in SETTINGS_TABLES
    }
    rules, unit_maps, filters = tables.values()
    violations = {
        f"{name} leaves a required field empty": table.exceptAll(
            table.dropna(
                subset=exclude_columns(table.columns, *_OPTIONAL_COLUMNS.get(name, ()))
            )
        )
        for name, table in tables.items()
    }
    violations |= {
        "report_rules repeats a rule_id": _find_duplicate_keys(rules, "rule_id"),
        "report_rules names an unknown unit_map": rules.dropna(subset="unit_map").join(
            unit_maps, "unit_map", "left_anti"
        ),
        "unit_maps repeats a src_unit": _find_duplicate_keys(
            unit_maps, "unit_map", "src_unit"
        ),
        "report_filters names an unknown list": filters.where(
            ~filters.list_name.isin(*LIST_NAMES)
        ),
    }
    errors = [
        f"{msg}: {row.asDict()}" for msg, df in violations.items() for row in df.take(1)
    ]
    if errors:
        raise SettingsError("; ".join(errors))


def _find_duplicate_keys(table: DataFrame, *keys: str) -> DataFrame:
    return table.groupBy(*keys).count().where(col("count") > 1)
