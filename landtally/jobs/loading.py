"""Jobs that load exports into fact tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from landtally.functions.labels import UNICODE_SPACE
from landtally.operators.cleaning import clean_facts
from landtally.schema import DIMENSIONS, FACT_COLUMNS
from landtally.session import session_settings
from landtally.sinks.tables import write_table
from landtally.sources.csv_exports import parse_lines
from landtally.sources.layouts import bind_columns
from landtally.sources.model_output import read_symbol, scanning

SORTED_TASK_ROWS = 1_000_000

# Column metadata key that records which characters were trimmed from a stored column.
_TRIMMED_METADATA_KEY = "trimmed"


def store_clean_facts(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Clean an export and write it to the ``clean_facts`` table, dropping the run column.

    The table uses the labelled export layout, so every report job accepts it. Label columns are
    marked as trimmed and files are sorted by variant, so reports on a few variants can skip most
    of the data. Each task sorts its whole partition, so the export is read in partitions of about
    ``SORTED_TASK_ROWS`` rows.
    """
    facts = clean_facts(bind_columns(read_symbol(spark, input_path)), UNICODE_SPACE)
    sorted_facts = facts.select(*FACT_COLUMNS).sortWithinPartitions("allscen3")
    label_columns = [
        col(name).alias(name, metadata={_TRIMMED_METADATA_KEY: UNICODE_SPACE})
        for name in DIMENSIONS
    ]
    with scanning():
        parallelism = spark.sparkContext.defaultParallelism
        num_partitions = max(math.ceil(facts.count() / SORTED_TASK_ROWS), parallelism)
        with session_settings(
            spark, {"spark.sql.files.minPartitionNum": str(num_partitions)}
        ):
            return write_table(
                sorted_facts.select(*label_columns, "year", "value"),
                output_dir,
                "clean_facts",
            )


def is_stored_trimmed(raw_facts: DataFrame, padding: str) -> bool:
    """Check whether column metadata marks every label column as already trimmed of ``padding``."""
    trimmed_chars = (
        raw_facts.schema[name].metadata.get(_TRIMMED_METADATA_KEY, "")
        for name in DIMENSIONS
    )
    return all(set(padding) <= set(chars) for chars in trimmed_chars)


def load_exports(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse export lines once and write all of them, partitioned by outcome.

    Under ``loaded_exports.parquet``, ``outcome=facts`` is the typed fact table,
    ``outcome=quarantine`` holds rejected lines with their text and status, and
    ``outcome=skipped`` holds blank lines. A single write overwrites all three partitions, so they
    always come from the same load.
    """
    status = col("status")
    outcome = when(status == "ok", "facts").when(status == "blank", "skipped")
    classified_lines = parse_lines(lines).withColumns(
        {
            "line_text": when(status != "ok", col("line_text")),
            "outcome": outcome.otherwise("quarantine"),
        }
    )
    return write_table(
        classified_lines, output_dir, "loaded_exports", partition_by=["outcome"]
    )


def select_loaded_facts(loaded: DataFrame) -> DataFrame:
    """Select the raw facts from the table written by :func:`load_exports`."""
    return bind_columns(loaded.where(col("outcome") == "facts"))
