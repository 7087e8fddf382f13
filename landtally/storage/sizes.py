"""Estimate and measure DataFrame sizes for size-dependent planning decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

_FIELD_OVERHEAD_BYTES = 16
_UNKNOWN_BYTES = (1 << 63) - 1


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. Runs no job; reliable for files and local data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def source_bytes(df: DataFrame) -> int:
    """Return the estimated total size of all sources of ``df`` without running a job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def file_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, ignoring non-file sources."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    )
    return sum(
        size
        for relation in relations
        if (size := relation.sizeInBytes()) != _UNKNOWN_BYTES
    )


def split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input partition size for file scans, in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def measured_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a DataFrame of strings and scalars with a full scan."""
    row_bytes = lit(_FIELD_OVERHEAD_BYTES * len(df.columns)).cast("long")
    for name, data_type in df.dtypes:
        if data_type == "string":
            row_bytes += coalesce(octet_length(name), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
