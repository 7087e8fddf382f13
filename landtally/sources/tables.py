"""Schemas and readers for the tables of a data directory, stored as ``<dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from landtally.operators.cleaning import clean_facts
from landtally.schema import (
    DELIVERY_SCHEMA,
    RAW_SCHEMA,
    REPORT_SCHEMA,
    build_label_schema,
)

SCHEMAS = {
    "output_ag": RAW_SCHEMA,
    "output_anonymous": build_label_schema(
        f"uni_{position}" for position in range(1, 10)
    ),
    "output_legacy": build_label_schema(f"i{position}" for position in range(1, 11)),
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "fact_deliveries": DELIVERY_SCHEMA,
    "published_reports": REPORT_SCHEMA,
    "observed_history": (
        "source string, variable string, unit string, region string, item string, year int, "
        "value double"
    ),
    "report_rules": (
        "rule_id bigint, rule_name string, src_var string, src_item string, any_unit boolean, "
        "unit_map string, dst_var string, dst_item string, divisor double, summed boolean, "
        "in_legacy boolean"
    ),
    "unit_maps": "unit_map string, src_unit string, dst_unit string",
    "report_filters": "preset string, list_name string, code string",
    "region_groups": "src_region string, region_group string",
    "item_tree": "item string, parent_item string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model output in ``data_dir`` and apply the standard cleaning."""
    return clean_facts(read_table(spark, data_dir, "output_ag"))
