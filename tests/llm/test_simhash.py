import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from landtally.llm import anchors, golay
from landtally.llm.components import connected_components
from landtally.llm.simhash import drop_near_duplicates, find_near_duplicates
from landtally.llm.tables import materialize
from landtally.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    create_documents_df,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, table


def compute_simhash(text):
    words = split_lowercase_words(text)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42)
        for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_golay_code_covers_all_blocks_within_half_the_covering_radius():
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(23), n)
    ]
    covered = np.zeros(1 << 23, bool)
    covered[golay.all_codewords()[:, None] ^ np.array(flip_masks, np.uint32)] = True
    assert covered.all() and anchors.COVERING_RADIUS == 6


def test_syndrome_lookup_matches_brute_force_codeword_scan():
    blocks = np.array(
        [0, 2**23 - 1, golay.GENERATOR, *Random(4).sample(range(2**23), 105)]
    )
    radii = np.arange(len(blocks)) % 27 - 2
    distances = np.bitwise_count(blocks[:, None] ^ golay.all_codewords())
    within_radius = np.nonzero(distances <= radii[:, None])
    assert sorted(zip(*golay.find_codewords_within(blocks, radii))) == list(
        zip(*within_radius, distances[within_radius])
    )
    assert (
        golay.find_nearest_codewords(blocks).codewords.tolist()
        == distances.argmin(axis=1).tolist()
    )
    assert not len(golay.find_nearest_codewords(blocks[:0]).codewords)


@pytest.mark.parametrize("max_distance, tile_size", [(1, 4096), (2, 4096), (3, 4)])
def test_finds_each_close_pair_exactly_once(spark, max_distance, tile_size):
    rng, fingerprints = Random(2), set()
    for centre in [0, -1, *(rng.getrandbits(64) for _ in range(30))]:
        bits = rng.sample(range(64), 7)
        fingerprints |= {
            centre ^ sum(1 << b for b in bits if rng.random() < 0.4) for _ in range(25)
        }
    signed_fingerprints = sorted(
        (value + 2**63) % 2**64 - 2**63 for value in fingerprints
    )
    fingerprints_df = table(
        spark, [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    pairs = combinations(signed_fingerprints, 2)
    assert_same_rows(
        anchors.find_close_pairs(fingerprints_df, max_distance, tile_size),
        [
            (high, low)
            for low, high in pairs
            if ((low ^ high) % 2**64).bit_count() <= max_distance
        ],
    )


def test_fingerprints_within_two_bits_probe_an_index_bucket():
    rng = Random(3)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in (1, 2)
        for bits in combinations(range(64), n)
    ]
    for centre in [
        0,
        0b111,
        0b111 << 23 | 0b11,
        *(rng.getrandbits(64) for _ in range(8)),
    ]:
        fingerprints = np.array(
            [centre ^ mask for mask in [0, *flip_masks]], np.uint64
        ).view(np.int64)
        (index_buckets,) = anchors._index_buckets(
            pa.array(fingerprints[:1]), 2
        ).to_pylist()
        probe_buckets = anchors._probe_buckets(pa.array(fingerprints), 2).to_pylist()
        assert all(set(index_buckets) & set(buckets) for buckets in probe_buckets)


def test_unrelated_fingerprints_rarely_collide(spark):
    # Using whole anchors as bucket keys would match about 1,860 of these 400 million ordered pairs.
    unrelated_df = spark.range(20_000).select(xxhash64("id").alias("fingerprint"))
    assert (
        anchors.find_bucket_matches(unrelated_df, 2, 4096)
        .where("node != neighbour")
        .count()
        <= 10
    )


def test_connected_components_handles_long_chains_cliques_and_stars(spark):
    nodes = Random(4).sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *combinations(nodes[70:80], 2),
        nodes[80:82],
    ]
    edges += [(max(nodes[100:]), node) for node in sorted(nodes[100:])[:-1]]
    edges_df = table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, neighbour long"
    )
    components = find_connected_components(nodes, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    near_duplicates = [
        make_doc(n, f"{generate_text(n % 3, 900)} {generate_text(-n, n % 7)}")
        for n in range(30)
    ]
    rows = [
        *near_duplicates,
        make_doc(50, near_duplicates[0][1].upper()),
        make_doc(51, "école"),
        make_doc(52, "ÉCOLE"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [compute_simhash(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    def build_expected_row(index, cluster):
        doc_ids = [rows[member][0] for member in cluster if rows[member][0] is not None]
        return (
            rows[index][0],
            f"{fingerprints[index]:016x}",
            min(doc_ids, default=None),
            len(cluster),
        )

    assert_same_rows(
        find_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, rows))
        ),
        [
            build_expected_row(*entry)
            for entry in find_connected_components(range(len(rows)), edges).items()
        ],
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        *EDGE_CASE_ROWS,
        make_doc(905, generate_text("repeated"), source="b"),
        make_doc(906, "ONE\n"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [EDGE_CASE_ROWS[index] for index in (0, 3, 4, 5, 7, 8, 10, 11)]
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(create_documents_df(spark, expected))
    )


def test_texts_are_shuffled_at_most_once(spark):
    documents_df = create_documents_df(
        spark, [make_doc(n, generate_text(n % 5)) for n in range(20)]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(drop_near_duplicates(documents_df))
    assert plan.count("Exchange hashpartitioning") == 2 and "Aggregate" not in plan


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_probes_are_not_broadcast_even_for_small_input_files(spark):
    fingerprints_df = materialize(
        spark.range(200).select(xxhash64("id").alias("fingerprint")), "fingerprints"
    )
    plan = get_final_plan(anchors.find_bucket_matches(fingerprints_df, 2, 4096))
    assert "SortMergeJoin" in plan and not re.search("BroadcastHashJoin .*Inner", plan)


def test_retained_row_keys_are_not_broadcast(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(
            spark, [make_doc(n, generate_text(n % 5)) for n in range(20)]
        )
    )
    assert "Broadcast" not in get_final_plan(deduplicated_df)
    assert_same_rows(deduplicated_df.select("doc_id"), [(n,) for n in range(5)])
