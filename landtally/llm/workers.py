"""Helpers for running the package's Arrow and NumPy code on size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from landtally.tasks import Batches, distribute_package

BATCH_BYTES = 4 << 20


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices that are at most ``BATCH_BYTES`` or contain a single row.

    Processing a batch allocates arrays many times its size, so Spark's own batches are too large.
    """
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > BATCH_BYTES:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each :func:`split_batches` slice of its input.

    The function is broadcast, so any model bound to it is sent and deserialized once per worker.
    The size of such a model must not depend on the corpus.
    """
    distribute_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_to_batches(
        input_batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for columns in input_batches:
            columns = list(columns) if isinstance(columns, tuple) else [columns]
            for batch in split_batches([pa.record_batch(columns, [""] * len(columns))]):
                yield broadcast_func.value(*batch.columns)

    return arrow_udf(apply_to_batches, return_type)
