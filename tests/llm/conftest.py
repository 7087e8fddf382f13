import base64

import pytest
import tiktoken
from tokenizers import Tokenizer

from landtally.llm.queries import get_tokenizer_path

# Published pre-tokenization regex for the byte-level BPE vocabularies.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def plain_tiktoken():
    """Return a reference encoder that tokenizes the full text in a single tiktoken call."""
    entries = map(
        bytes.split,
        get_tokenizer_path("byte_bpe_50k.tiktoken").read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def plain_tokenizers():
    """Return a factory that builds a single-call reference encoder from a tokenizer file."""

    def load_encoder(name="byte_bpe_50k.json"):
        tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return load_encoder
