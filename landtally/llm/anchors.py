"""Hamming-distance self-join of 64-bit fingerprints, bucketed by covering-code anchors.

The anchors are the 2 ** 24 codewords of a covering code on the low 46 bits: the direct sum of two
Golay codes. The Golay code is perfect, with radius 3, so every fingerprint has exactly one nearest
anchor, at most 6 bits away, and is indexed there. Any fingerprint within ``d`` bits of it is then
within ``6 + d`` bits of that anchor. Each fingerprint probes all anchors in that radius, 78 on
average for ``d = 2``, and is compared on all 64 bits with the fingerprints indexed there.

A probe need not be compared with everything indexed at an anchor. Each bit by which it lies outside
one of the anchor's Golay spheres adds to its distance from all those fingerprints, and the remainder
of ``d`` is its *slack*. If the high 18 bits are split into ``slack + 1`` bands, any match must agree
with it on a whole band. Each anchor therefore has one bucket (the ``shelf`` column) per band and
value, and a probe checks only its own buckets. No pair is missed, and for ``d = 2`` a fingerprint
collides with one in 200 million unrelated ones.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from landtally.llm import arrays, golay
from landtally.llm.tables import materialize
from landtally.llm.workers import make_batch_udf
from landtally.operators.joins import materialize_lookup

COVERING_RADIUS = 2 * golay.RADIUS

_HIGH_BITS = 64 - 2 * golay.LENGTH
_ANCHOR_BITS = 2 * golay.DIMENSION

# A file split holds too many fingerprints for one task to explode into all their probe buckets.
_PROBES_PER_TASK = 100_000


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 4096
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits, once.

    The larger value is returned as ``node`` and the smaller as ``neighbour``. To handle skew, the
    comparisons for a bucket with more than ``tile_size`` indexed fingerprints are split into a grid
    of tiles that run in different tasks. The input is read more than once and should be
    materialized.
    """
    node = col("node")
    neighbour = col("neighbour")
    is_close = bit_count(node.bitwiseXOR(neighbour)) <= max_distance
    candidates_df = find_bucket_matches(fingerprints, max_distance, tile_size)
    return candidates_df.where((neighbour < node) & is_close).distinct()


def find_bucket_matches(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return one row per bucket collision of a probing ``node`` with an indexed ``neighbour``."""
    spark = fingerprints.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(fingerprints.count() / _PROBES_PER_TASK), parallelism
    )
    repartitioned_df = fingerprints.select("fingerprint").repartition(num_partitions)
    index_udf, probe_udf = (
        make_batch_udf(
            spark, partial(bucket_fn, max_distance=max_distance), "array<long>"
        )
        for bucket_fn in (_index_buckets, _probe_buckets)
    )

    index_df = materialize(
        repartitioned_df.withColumn("shelf", explode(index_udf("fingerprint"))),
        "residents",
    )
    probes_df = repartitioned_df.withColumn("shelf", explode(probe_udf("fingerprint")))
    grid_sizes_df = index_df.groupBy("shelf").agg(
        ceil(count("*") / tile_size).alias("side")
    )
    skewed_df = materialize_lookup(grid_sizes_df.where(col("side") > 1))
    # Force a sort-merge join: Spark sizes the exploded probes by the input file and would broadcast them.
    return (
        _replicate_to_tiles(probes_df, skewed_df, "node", own="row", every="column")
        .hint("merge")
        .join(
            _replicate_to_tiles(
                index_df, skewed_df, "neighbour", own="column", every="row"
            ),
            ["shelf", "row", "column"],
        )
        .select("node", "neighbour")
    )


def _replicate_to_tiles(
    bucketed_df: DataFrame, skewed_df: DataFrame, output_col: str, own: str, every: str
) -> DataFrame:
    """Salt each fingerprint on the ``own`` axis of its bucket's grid; replicate it along ``every``."""
    grid_size = coalesce("side", lit(1)).cast("int")
    return bucketed_df.join(skewed_df, "shelf", "left").select(
        "shelf",
        col("fingerprint").alias(output_col),
        pmod(F.hash("fingerprint"), grid_size).alias(own),
        explode(sequence(lit(0), grid_size - 1)).alias(every),
    )


def _split_golay_blocks(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the low and high Golay blocks of each fingerprint."""
    values = fingerprints.to_numpy()
    return values % (1 << golay.LENGTH), (values >> golay.LENGTH) % (1 << golay.LENGTH)


def _index_buckets(fingerprints: pa.Array, max_distance: int) -> pa.Array:
    """Return each fingerprint's bucket IDs at its nearest anchor, for every possible slack."""
    low, high = (
        golay.find_nearest_codewords(block).codewords
        for block in _split_golay_blocks(fingerprints)
    )
    row_indices, slacks = np.divmod(
        np.arange(len(fingerprints) * (max_distance + 1)), max_distance + 1
    )
    return _compute_bucket_ids(
        fingerprints, row_indices, (low << golay.DIMENSION | high)[row_indices], slacks
    )


def _probe_buckets(fingerprints: pa.Array, max_distance: int) -> pa.Array:
    """Return the bucket IDs each fingerprint probes, across all anchors in its search radius."""
    radius, (low, high) = COVERING_RADIUS + max_distance, _split_golay_blocks(
        fingerprints
    )
    low_matches = golay.find_codewords_within(
        low, radius - golay.find_nearest_codewords(high).distances
    )
    high_matches = golay.find_codewords_within(
        high[low_matches.owners], radius - low_matches.distances
    )
    anchors = (
        low_matches.codewords[high_matches.owners] << golay.DIMENSION
        | high_matches.codewords
    )
    distances = low_matches.distances[high_matches.owners], high_matches.distances
    radius_used = sum(np.maximum(distance, golay.RADIUS) for distance in distances)
    return _compute_bucket_ids(
        fingerprints,
        low_matches.owners[high_matches.owners],
        anchors,
        (radius - radius_used).clip(0),
    )


def _compute_bucket_ids(
    fingerprints: pa.Array,
    row_indices: np.ndarray,
    anchors: np.ndarray,
    slacks: np.ndarray,
) -> pa.Array:
    """Return a list per fingerprint with ``slack + 1`` bucket IDs for each (anchor, slack) pair.

    ``row_indices`` maps each anchor to its fingerprint and must be in ascending order. From the
    least significant bit, a bucket ID packs the anchor, the band's bits and the band's mask.
    """
    high_bits = (fingerprints.to_numpy() >> 2 * golay.LENGTH)[row_indices]
    anchor_counts = np.bincount(row_indices, minlength=len(fingerprints))

    band_counts = slacks + 1
    band = arrays.ranges(np.zeros_like(band_counts), band_counts)
    num_bands = np.repeat(band_counts, band_counts)
    masks = (1 << _HIGH_BITS * (band + 1) // num_bands) - (
        1 << _HIGH_BITS * band // num_bands
    )
    band_keys = masks << _HIGH_BITS | masks & np.repeat(high_bits, band_counts)
    offsets = arrays.sizes_to_offsets(band_counts)[
        arrays.sizes_to_offsets(anchor_counts)
    ]
    return pa.ListArray.from_arrays(
        offsets, band_keys << _ANCHOR_BITS | np.repeat(anchors, band_counts)
    )
