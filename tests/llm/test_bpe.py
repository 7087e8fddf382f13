import pytest
from hypothesis import given, settings

from landtally.llm.bpe import (
    TreeTokenizer,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from landtally.llm.queries import load_byte_bpe_tokenizer, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan


@pytest.fixture(scope="module")
def tokenizer():
    return load_byte_bpe_tokenizer()


@pytest.fixture(scope="module")
def tiny_leaves():
    return TreeTokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken"), leaf_size=1
    )


@settings(max_examples=500, deadline=None)
@given(text=EDGE_CASE_TEXTS)
def test_join_at_any_boundary_matches_full_text_encoding(
    tokenizer, plain_tiktoken, text
):
    expected = plain_tiktoken(text)
    for boundary in range(len(text) + 1):
        assert (
            tokenizer.join(
                plain_tiktoken(text[:boundary]), plain_tiktoken(text[boundary:])
            )
            == expected
        )


@settings(max_examples=200, deadline=None)
@given(text=EDGE_CASE_TEXTS)
def test_round_trip_with_minimum_leaf_size(tiny_leaves, plain_tiktoken, text):
    token_ids = tiny_leaves.encode(text)
    assert token_ids == plain_tiktoken(text)
    assert tiny_leaves.decode(token_ids) == text.encode()


@pytest.mark.parametrize("unit", ["a", "\n", " ", "=", "0", "ab", "雑", "\xa0"])
def test_window_expands_to_cover_cascading_token_changes(
    tokenizer, plain_tiktoken, unit
):
    text = f"x{unit * 9_999}y"
    assert tokenizer.encode(text) == plain_tiktoken(text)


@pytest.mark.parametrize("length", [255, 256, 257, 258, 512, 513])
def test_long_whitespace_runs_match_reference_encoding(
    tokenizer, plain_tiktoken, length
):
    newlines = "\n" * length
    for text in (f"x{newlines}", f"x{newlines}y", f"{newlines} y"):
        assert tokenizer.encode(text) == plain_tiktoken(text)


def test_encodes_millions_of_consecutive_newlines(tokenizer, plain_tiktoken):
    expected = (
        plain_tiktoken("x") + plain_tiktoken("\n\n") * 1_100_000 + plain_tiktoken("\ny")
    )
    assert tokenizer.encode("x" + "\n" * 2_200_001 + "y") == expected


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, plain_tiktoken):
    df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    decoded_df = decode_documents(encode_documents(df, tokenizer), tokenizer)
    assert_same_rows(
        decoded_df.select("doc_id", "token_ids", "decoded"),
        [
            (doc_id, plain_tiktoken(text), (text or "").encode())
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )
    assert "Exchange" not in get_final_plan(decoded_df.select("decoded"))


def test_single_pass_matches_separate_encode_and_decode(spark, tokenizer):
    df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    single_pass_df = encode_and_decode(df, tokenizer)
    assert_same_rows(
        single_pass_df, decode_documents(encode_documents(df, tokenizer), tokenizer)
    )
    assert get_final_plan(single_pass_df).count("apply_to_batches(") == 1
    assert encode_and_decode(create_documents_df(spark, []), tokenizer).collect() == []


def test_handles_null_token_ids_and_empty_input(spark, tokenizer):
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([64],)], "token_ids array<int>"
    ).coalesce(1)
    decoded_df = decode_documents(token_ids_df, tokenizer).select("decoded")
    assert_same_rows(decoded_df, [(None,), (b"",), (b"a",)])
    assert encode_documents(create_documents_df(spark, []), tokenizer).collect() == []
