"""Read the delivery feed as a stream and run streaming queries over the available data."""

import math
import threading
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from landtally.schema import DELIVERY_SCHEMA
from landtally.session import session_settings
from landtally.storage.sizes import source_bytes

BATCH_BYTES = 8 << 30
# Used when the size of the feed is unknown at the time its consumers first start.
DEFAULT_STATE_PARTITIONS = 64

_STATE_PARTITION_BYTES = 256 << 20
_MIN_STATE_PARTITIONS = 8
_MAX_STATE_PARTITIONS = 16_384

# Deliveries can be arbitrarily late, so there is no watermark and state is unbounded. RocksDB
# keeps state on disk, and changelog checkpointing persists only the changes of each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config when it starts, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


def read_feed(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream of deliveries.

    Each micro-batch contains as many files as fit into ``batch_bytes``, and at least one.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def replay_feed(
    deliveries_df: DataFrame,
    folder: str,
    batch_bytes: int = BATCH_BYTES,
    min_batches: int = 3,
) -> DataFrame:
    """Replay stored deliveries unchanged as a stream, in batches of at most ``batch_bytes``.

    Use this to backfill a new consumer. The rows are staged as files in ``folder``, which must not
    exist yet. Even a small table is split into ``min_batches`` batches.
    """
    spark = deliveries_df.sparkSession
    rows_per_file = math.ceil(deliveries_df.count() / min_batches)
    deliveries_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    staged_bytes = source_bytes(spark.read.schema(DELIVERY_SCHEMA).parquet(folder))
    return read_feed(spark, folder, min(batch_bytes, staged_bytes // min_batches + 1))


def estimate_state_partitions(deliveries_df: DataFrame) -> int:
    """Estimate the number of state partitions from the file size of the stored deliveries."""
    num_partitions = math.ceil(source_bytes(deliveries_df) / _STATE_PARTITION_BYTES)
    return min(max(num_partitions, _MIN_STATE_PARTITIONS), _MAX_STATE_PARTITIONS)


def keep_latest_within_partition(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per ``key`` in each Arrow batch of a partition.

    A stateful operator shuffles all rows of a key to the task that holds its state. This map-side
    deduplication reduces the skew from hot keys before that shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if order_by:
                batch = batch.sort_by([(name, "descending") for name in order_by])
            indexed = pa.table(batch.select(key)).append_column(
                "_row", [range(len(batch))]
            )
            first_indices = indexed.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, keeping the first row to arrive."""
    return keep_latest_within_partition(df, key).dropDuplicates(list(key))


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    state_partitions: int,
) -> None:
    """Process all available data, then stop. The next call resumes from ``checkpoint_dir``.

    ``state_partitions`` is fixed when the query first starts. The session's shuffle partition count
    is unsuitable, because it is set high for adaptive query execution to coalesce.
    """
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_SETTINGS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _QUERY_START_LOCK, session_settings(spark, settings):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
