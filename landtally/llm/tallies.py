"""Distributed count aggregation for key sets too large for a single machine.

A corpus has about as many distinct n-grams as words, and one Spark row per n-gram would be several
times the size of the text. Tasks therefore pre-aggregate their counts map-side, which reduces even
the most frequent key to one entry, and shuffle them as compressed payloads (the ``parcel`` column),
one per *bin* of keys. The number of bins grows with the corpus, and each is reduced by one task.

With very many bins, a task would have only a few keys per bin. The shuffle then runs in stages:
payloads are sent to groups of bins first and repartitioned from there, which keeps the number of
payloads proportional to the corpus size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landtally.tasks import Batches, distribute_package

TEXT_BYTES_PER_BIN = 12 << 20
FAN_OUT = 8192

_BUFFER_BYTES = 32 << 20
_PAYLOAD_SCHEMA = "bin int, parcel binary"

# Tables with a ``key`` column (string or unsigned integer) and a ``count`` column.
CountTables = Iterator[pa.Table]
_BinPartitioner = Callable[[pa.Array], np.ndarray]


def make_count_table(keys: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Table:
    """Build an Arrow table of keys and their counts."""
    return pa.table({"key": keys, "count": counts})


def merge_counts(count_tables: Iterable[pa.Table]) -> pa.Table:
    """Sum the counts by key across one or more tables. Integer keys are sorted ascending."""
    combined = pa.concat_tables(count_tables)
    if not pa.types.is_integer(combined["key"].type):
        totals = combined.group_by("key", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return make_count_table(totals["key"], totals["count_sum"])
    keys = combined["key"].to_numpy()
    counts = combined["count"].to_numpy()
    del combined
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
    return make_count_table(
        keys[group_starts], np.add.reduceat(counts[order], group_starts)
    )


def estimate_bin_count(text_bytes: int, bytes_per_bin: int = TEXT_BYTES_PER_BIN) -> int:
    """Estimate the number of bins needed for the n-grams in ``text_bytes`` bytes of text."""
    return max(1, math.ceil(text_bytes / bytes_per_bin))


def hash_bins(hashes: np.ndarray | pa.Array, n_bins: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``n_bins`` equal-width ranges."""
    return ((np.asarray(hashes) >> 32) * n_bins >> 32).astype(np.int32)


def shuffle_counts_to_bins(
    df: DataFrame,
    count: Callable[[Batches], CountTables],
    bin_of: _BinPartitioner,
    n_bins: int,
) -> DataFrame:
    """Apply ``count`` to ``df`` and shuffle the counts as payloads, one partition per ``bin``."""
    distribute_package(df.sparkSession)
    width = 1
    while width * FAN_OUT < n_bins:
        width *= FAN_OUT
    payloads_df = df.mapInArrow(
        partial(_emit_partial_counts, count, bin_of, width), _PAYLOAD_SCHEMA
    )
    while width := width // FAN_OUT:
        rebin_payloads = partial(_emit_partial_counts, open_parcels, bin_of, width)
        payloads_df = payloads_df.hint("rebalance", "bin").mapInArrow(
            rebin_payloads, _PAYLOAD_SCHEMA
        )
    return payloads_df.repartitionById(n_bins, col("bin"))


def open_parcels(batches: Iterable[pa.RecordBatch]) -> CountTables:
    """Deserialize each payload into a count table."""
    for batch in batches:
        for payload in batch["parcel"]:
            yield pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
                use_threads=False
            )


def _emit_partial_counts(
    count: Callable[[Batches], CountTables],
    bin_of: _BinPartitioner,
    width: int,
    batches: Batches,
) -> Batches:
    """Buffer and merge counts, emitting one payload per group of ``width`` bins on each flush."""
    count_tables = filter(len, count(batches))
    for first_table in count_tables:
        yield _pack_payloads(
            merge_counts(_fill_buffer(first_table, count_tables)), bin_of, width
        )


def _fill_buffer(first_table: pa.Table, remaining_tables: CountTables) -> CountTables:
    yield first_table
    buffered_bytes = first_table.nbytes
    while (
        buffered_bytes < _BUFFER_BYTES
        and (table := next(remaining_tables, None)) is not None
    ):
        buffered_bytes += table.nbytes
        yield table


def _pack_payloads(
    totals: pa.Table, bin_of: _BinPartitioner, width: int
) -> pa.RecordBatch:
    bins = bin_of(totals["key"].combine_chunks()) // width
    if np.any(bins[1:] < bins[:-1]):
        order = np.argsort(bins, kind="stable")
        totals, bins = totals.take(order), bins[order]
    bin_starts = np.flatnonzero(np.diff(bins, prepend=-1))
    payloads = [
        _compress(totals[start:stop])
        for start, stop in pairwise([*bin_starts, len(bins)])
    ]
    return pa.record_batch(
        {"bin": pa.array(bins[bin_starts], pa.int32()), "parcel": payloads}
    )


def _compress(totals: pa.Table) -> bytes:
    is_integer = pa.types.is_integer(totals["key"].type)
    sink = pa.BufferOutputStream()
    pq.write_table(
        totals,
        sink,
        compression="zstd",
        use_dictionary=["count"],
        column_encoding={
            "key": "DELTA_BINARY_PACKED" if is_integer else "DELTA_LENGTH_BYTE_ARRAY"
        },
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
