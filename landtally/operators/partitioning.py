"""Size-based repartitioning for aggregations that have nearly as many groups as rows.

By default, Spark partially aggregates a whole file split in one task, then merges the results in
a fixed number of shuffle partitions. Both stages need more memory per task as the input grows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from landtally.storage.sizes import file_bytes

# About 500,000 facts, which take 30x their stored size in an aggregation's hash table.
STORED_TASK_BYTES = 4 << 20


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys``, deriving the partition count from the input file size.

    Grouping by these keys or a superset then needs no further shuffle. The keys should have high
    cardinality. An input that needs at most one partition per core is returned unchanged.
    """
    num_partitions = math.ceil(file_bytes(rows) / STORED_TASK_BYTES)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(num_partitions, *keys)
