"""Readers for the document table and column expressions shared by the operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from landtally.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are separated by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels, which cover a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def normalised_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def has_words() -> Column:
    """Return whether ``text`` contains a non-whitespace character. False for null."""
    return normalised_text().rlike(NON_SPACE)


def document_key(*context: Column) -> Column:
    """Return a key for joining results back to input rows, even with null or duplicate ids.

    Keys sort by ``doc_id``, nulls last. Rows with the same id, text and ``context`` share a key.
    """
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        document_id(),
        xxhash64(normalised_text(), *context).alias("content"),
    )


def deterministic_uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def scratch_name(purpose: str) -> str:
    """Generate a unique temporary column name that cannot collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex}"
