"""On-disk token id storage with per-shard grammar compression and random access.

A store is a directory with two Parquet tables. ``shards`` has one row per run of consecutive
documents. Its binary columns are arrays of little-endian unsigned integers:

==================  ================================================================================
``part``            The range partition of document ids, written by one task, containing the shard
``offset``          The number of tokens in the partition's preceding shards
``n_tokens``        The number of tokens in the shard
``doc_ids``         The ids of the shard's documents
``doc_tokens``      The number of tokens in each document
``terminals``       Symbols below this are token ids, and symbol ``terminals + i`` is rule ``i``
``symbol_bytes``    The byte width of the integers in ``rules`` and ``sequence``
``rules``           Two symbols per rule
``lengths``         The number of tokens that each rule expands to, as four-byte integers
``sequence``        The symbols that expand to the shard's tokens
==================  ================================================================================

``parts`` has one row per ``part``, with ``part_start`` (the number of tokens in all preceding
partitions) and ``longest_shard`` (the token count of its longest shard). It is written last, so a
partially written store cannot be opened.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from landtally.llm import arrays
from landtally.llm.batch_encoder import BatchEncoder
from landtally.llm.documents import document_id, normalised_text
from landtally.llm.grammar import Grammar, compress
from landtally.llm.tables import LARGE_ROW_OPTIONS
from landtally.llm.workers import split_batches
from landtally.operators.joins import broadcast_if_small
from landtally.tasks import Batches, distribute_package

_SHARD_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "terminals long, symbol_bytes long, rules binary, lengths binary, sequence binary"
)


@dataclass(frozen=True)
class ShardLayout:
    """Shard size and compression settings.

    A shard is closed after the document that brings it to at least ``tokens`` tokens. A grammar
    rule requires at least ``min_rule_uses`` uses.
    """

    tokens: int = 1 << 20
    min_rule_uses: int = 8


def write_token_store(
    documents: DataFrame,
    path: str,
    encoder: BatchEncoder,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize each full text, append ``end_id`` and write the ids to a new store at ``path``.

    Documents are sorted by ascending ``doc_id`` with nulls last, and ties are broken on the text
    only. Duplicate rows are preserved. A null or empty text is stored as just ``end_id``. Documents
    are never split across shards, and other columns are ignored. Empty input produces an empty
    store. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    distribute_package(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_partition(batches: Batches) -> Batches:
        encoded_batches = (
            _encode_batch(batch, broadcast_encoder.value, end_id)
            for batch in split_batches(batches)
        )
        offset = 0
        for shard in _batch_into_shards(encoded_batches, layout.tokens):
            row = _build_shard_row(
                shard, TaskContext.get().partitionId(), offset, layout.min_rule_uses
            )
            offset += row["n_tokens"][0].as_py()
            yield row

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts_df = documents.select(document_id(), normalised_text())
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = sorted_df.mapInArrow(encode_partition, _SHARD_SCHEMA)
    shards_df.write.options(**LARGE_ROW_OPTIONS).parquet(f"{path}/shards")

    # An unpartitioned window is safe here because there is only one row per write task.
    running_total = F.sum("tokens").over(Window.orderBy("part"))
    size_aggs = F.sum("n_tokens").alias("tokens"), F.max("n_tokens").alias(
        "longest_shard"
    )
    part_sizes_df = _read_shards(spark, path).groupBy("part").agg(*size_aggs)
    parts_df = part_sizes_df.withColumn(
        "part_start", running_total - col("tokens")
    ).drop("tokens")
    parts_df.write.parquet(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``packed_ids``.

    ``start`` is the document's token offset in the store. The ids are little-endian unsigned 32-bit
    integers and include the end-of-document id.
    """

    def decompress_shards(batches: Batches) -> Batches:
        for shard in (
            row for batch in split_batches(batches) for row in batch.to_pylist()
        ):
            offsets = arrays.sizes_to_offsets(shard["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "packed_ids": arrays.pack(_load_grammar(shard).expand(), offsets),
                }
            )

    schema = "doc_id long, start long, n_tokens long, packed_ids binary"
    return _read_shards_with_start(spark, path).mapInArrow(decompress_shards, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` without decompressing any others.

    Returns ``start`` and ``packed_ids`` for each shard that overlaps the range. The range is looked
    up in ``parts`` first, so that the scan can prune the other shards using Parquet statistics.
    """

    def extract_range(batches: Batches) -> Batches:
        for shard in (
            row for batch in split_batches(batches) for row in batch.to_pylist()
        ):
            slice_start = max(start, shard["start"])
            ids = _load_grammar(shard).extract(
                slice_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [slice_start], "packed_ids": [ids.tobytes()]}
            )

    shard_end = col("start") + col("n_tokens")
    overlaps = greatest("start", lit(start)) < least(shard_end, lit(stop))
    shards_df = _read_shards_with_start(spark, path).where(
        _shard_pruning_predicate(spark, path, start, stop) & overlaps
    )
    return shards_df.drop("doc_ids", "doc_tokens").mapInArrow(
        extract_range, "start long, packed_ids binary"
    )


def _shard_pruning_predicate(
    spark: SparkSession, path: str, start: int, stop: int
) -> Column:
    """Build a pushdown predicate that selects the shards that may overlap a token range."""
    part = col("part")
    offset = col("offset")
    part_start = col("part_start")
    part_info = struct("part", "part_start", "longest_shard")
    boundary_aggs = (
        F.max(when(part_start <= x, part_info))
        for x in (max(start, 0), max(stop - 1, 0))
    )
    first, last = _read_parts(spark, path).agg(*boundary_aggs).first()
    if first is None:
        return lit(False)
    min_offset = start - first.part_start - first.longest_shard
    lower_bound = (part > first.part) | (part == first.part) & (offset > min_offset)
    upper_bound = (part < last.part) | (part == last.part) & (
        offset < stop - last.part_start
    )
    return lower_bound & upper_bound


def _encode_batch(
    batch: pa.RecordBatch, encoder: BatchEncoder, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    packed_ids = arrays.pack(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )
    return pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})


def _batch_into_shards(encoded_batches: Batches, shard_tokens: int) -> Batches:
    """Rebatch encoded documents into one batch per shard."""
    buffer: list[pa.RecordBatch] = []
    remaining_tokens = shard_tokens
    for batch in encoded_batches:
        while len(batch):
            offsets = arrays.unpack(batch["ids"], "<u4")[1]
            n_docs = int(
                np.clip(np.searchsorted(offsets, remaining_tokens), 1, len(batch))
            )
            buffer.append(batch[:n_docs])
            batch = batch[n_docs:]
            remaining_tokens = remaining_tokens - offsets[n_docs]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _build_shard_row(
    shard: pa.RecordBatch, part: int, offset: int, min_uses: int
) -> pa.RecordBatch:
    ids, offsets = arrays.unpack(shard["ids"], "<u4")
    grammar = compress(ids, min_uses)
    symbol_bytes = 2 if grammar.terminals + len(grammar.rules) <= 1 << 16 else 4
    return pa.record_batch(
        {
            "part": [part],
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(shard)], shard["doc_id"]),
            "doc_tokens": [np.diff(offsets)],
            "terminals": [grammar.terminals],
            "symbol_bytes": [symbol_bytes],
            "rules": [grammar.rules.astype(f"<u{symbol_bytes}").tobytes()],
            "lengths": [grammar.lengths.astype("<u4").tobytes()],
            "sequence": [grammar.sequence.astype(f"<u{symbol_bytes}").tobytes()],
        }
    )


def _load_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        shard["terminals"],
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_dtype),
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    schema = "part long, part_start long, longest_shard long"
    return spark.read.schema(schema).parquet(f"{path}/parts")


def _read_shards_with_start(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards, adding the global offset of each shard's first token as ``start``."""
    distribute_package(spark)
    shards_df = _read_shards(spark, path).join(
        broadcast_if_small(_read_parts(spark, path)), "part"
    )
    return shards_df.withColumn("start", col("part_start") + col("offset"))
