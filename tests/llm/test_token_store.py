from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from landtally.llm.batch_encoder import BatchEncoder
from landtally.llm.grammar import compress
from landtally.llm.queries import get_tokenizer_path
from landtally.llm.token_store import (
    ShardLayout,
    read_token_range,
    read_token_store,
    write_token_store,
)
from landtally.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_doc,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan

EOS_TOKEN_ID = 70_000
ROWS = [make_doc(n * 37 % 200, generate_text(n)) for n in range(200)] + EDGE_CASE_ROWS


def unpack_token_ids(row):
    return np.frombuffer(row.packed_ids, "<u4").tolist()


def max_pair_count(sequence):
    pair_counts, last_position = Counter(), {}
    for position, pair in enumerate(pairwise(sequence.tolist())):
        if last_position.get(pair) != position - 1:
            pair_counts[pair] += 1
            last_position[pair] = position
    return max(pair_counts.values(), default=0)


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encode_whole(plain_tokenizers):
    return plain_tokenizers()


@pytest.fixture(scope="module")
def store(spark, encoder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store"))
    documents_df = create_documents_df(spark, ROWS)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            with_conflicting_columns(documents_df),
            path,
            encoder,
            EOS_TOKEN_ID,
            ShardLayout(1000, 3),
        )
    return path


def test_compress_matches_hand_computed_grammar():
    grammar = compress(np.array([1, 2, 3, 1, 2, 3, 0, 1, 2]), min_uses=2)
    assert grammar.rules.tolist() == [[1, 2], [4, 3]]
    assert grammar.lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [5, 5, 0, 4]


@pytest.mark.parametrize("period", [[7], [1, 2], list(range(40))])
def test_compresses_periodic_sequences(period):
    grammar = compress(np.array(period * 4000), min_uses=2)
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 400


@pytest.mark.parametrize(
    "passage_length", [64, 20_000], ids=["small gain", "many pairs"]
)
def test_repeated_passage_in_noise_compresses_to_one_symbol(passage_length):
    rng = np.random.default_rng(0)
    passage = rng.permutation(passage_length)
    noise = rng.integers(30_000, 50_000, (8, 5000))
    token_ids = np.concatenate([part for filler in noise for part in (passage, filler)])
    grammar = compress(token_ids, min_uses=8)
    assert len(grammar.sequence) == noise.size + 8
    assert np.array_equal(grammar.expand(), token_ids)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 70_000]), max_size=300), st.integers(2, 5)
)
def test_compress_replaces_all_frequent_pairs(token_ids, min_uses):
    grammar = compress(np.array(token_ids), min_uses)
    assert max_pair_count(grammar.sequence) < min_uses
    assert grammar.expand().tolist() == token_ids


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 70_000]), min_size=1, max_size=300),
    st.data(),
)
def test_grammar_extracts_arbitrary_ranges(token_ids, data):
    grammar = compress(np.array(token_ids), min_uses=2)
    start = data.draw(st.integers(0, len(token_ids) - 1))
    stop = data.draw(st.integers(start, len(token_ids) + 5))
    assert grammar.expand().tolist() == token_ids
    assert grammar.extract(start, stop).tolist() == token_ids[start:stop]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, encode_whole, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        *map(encode_whole, texts)
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(plain_tokenizers):
    token_ids, _ = BatchEncoder(get_tokenizer_path("word_bpe_49k.json")).encode(
        pa.array(["It's  A test"])
    )
    assert token_ids.tolist() == plain_tokenizers("word_bpe_49k.json")("It's  A test")


def test_edge_case_rows_round_trip_in_order_across_shards(spark, store, encode_whole):
    stored_rows = sorted(
        read_token_store(spark, store).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row)) for row in stored_rows],
        [(doc_id, [*encode_whole(text), EOS_TOKEN_ID]) for doc_id, text, *_ in ROWS],
    )
    sort_keys = [(row.doc_id is None, row.doc_id) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    end_offsets = list(accumulate(len(unpack_token_ids(row)) for row in stored_rows))
    assert [row.start + row.n_tokens for row in stored_rows] == end_offsets
    shards_df = spark.read.parquet(f"{store}/shards")
    assert shards_df.count() > shards_df.select("part").distinct().count() > 1


def test_reads_token_range_across_shards(spark, store):
    def collect_token_ids(df):
        return [
            token_id
            for row in sorted(df.collect(), key=lambda row: row.start)
            for token_id in unpack_token_ids(row)
        ]

    all_token_ids = collect_token_ids(read_token_store(spark, store))
    for start, stop in [
        (0, 1),
        (777, 9_000),
        (50, 50),
        (len(all_token_ids) - 3, 10**12),
    ]:
        assert (
            collect_token_ids(read_token_range(spark, store, start, stop))
            == all_token_ids[start:stop]
        )


def test_range_predicate_is_pushed_down_to_scan(spark, store):
    part, part_start = (
        spark.read.parquet(f"{store}/parts").select("part", "part_start").tail(1)[0]
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(
            read_token_range(spark, store, part_start + 5, part_start + 15)
        )
    assert (
        f"Or(GreaterThan(part,{part}),And(EqualTo(part,{part}),GreaterThan(offset,"
        in plan
    )
    assert (
        f"Or(LessThan(part,{part}),And(EqualTo(part,{part}),LessThan(offset,15)))"
        in plan
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, encoder, tmp_path):
    write_token_store(
        create_documents_df(spark, []), str(tmp_path), encoder, EOS_TOKEN_ID
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 9).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            create_documents_df(spark, ROWS[:1]), str(tmp_path), encoder, EOS_TOKEN_ID
        )
