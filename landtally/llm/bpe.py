"""Byte-level BPE as a monoid: texts are encoded in halves, and the halves' token ids are joined.

A join only needs to re-encode a window around the split point, because:

* A token sequence is the encoding of its text if and only if no token crosses a boundary of the
  split pattern and every adjacent pair within a pre-token re-encodes to itself. This property is
  local, so two valid sequences can be spliced at any token they share.
* Splitting a text only moves split pattern boundaries within three bytes of the split point: the
  length of the longest contraction, and of the widest whitespace character.

The fourth token from either edge of the window is therefore unaffected by the split. If
re-encoding leaves the four outermost tokens unchanged, no token outside the window can change.
"""

import base64
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from landtally.llm import arrays
from landtally.llm.documents import normalised_text
from landtally.llm.workers import make_batch_udf

# Pre-tokenization regex for byte-level rank files. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Equivalent pattern that consumes whitespace in blocks, since matching a million characters one at
# a time overflows the regex engine.
_STRIDING_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{256})*\s+(?!\S)")
_GUARD_TOKENS = 4


class TreeTokenizer:
    """Encodes and decodes by tree reduction, with up to ``leaf_size`` characters or ids per leaf."""

    def __init__(self, ranks: dict[bytes, int], leaf_size: int = 1024):
        if leaf_size < 1:
            raise ValueError("leaf_size must be at least 1")
        self._ranks = ranks
        self._leaf_size = leaf_size
        self._mid_character = {
            rank for token, rank in ranks.items() if token[0] & 0xC0 == 0x80
        }

    @classmethod
    def from_file(cls, path: str | Path, leaf_size: int = 1024) -> "TreeTokenizer":
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, leaf_size
        )

    def encode(self, text: str) -> list[int]:
        """Encode a text into token ids."""
        if len(text) <= self._leaf_size:
            return self._leaves.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Return the token ids of two concatenated texts, given the ids of each."""
        window_radius = 2 * _GUARD_TOKENS
        while True:
            start = max(len(left) - window_radius, 0)
            stop = min(window_radius, len(right))
            while start > 0 and left[start] in self._mid_character:
                start -= 1
            while stop < len(right) and right[stop] in self._mid_character:
                stop += 1
            window = left[start:] + right[:stop]
            reencoded = self._leaves.encode_ordinary(self._leaves.decode(window))
            left_stable = (
                start == 0 or reencoded[:_GUARD_TOKENS] == window[:_GUARD_TOKENS]
            )
            right_stable = (
                stop == len(right)
                or reencoded[-_GUARD_TOKENS:] == window[-_GUARD_TOKENS:]
            )
            if left_stable and right_stable:
                return left[:start] + reencoded + right[stop:]
            window_radius *= 2

    def decode(self, ids: list[int]) -> bytes:
        """Decode token ids to bytes rather than text, since a half may end mid-character."""
        if len(ids) <= self._leaf_size:
            return self._leaves.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode each text into a list of token ids."""
        ids = [np.array(self.encode(text), np.int32) for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. A null list decodes to null."""
        id_arrays = id_lists.to_numpy(zero_copy_only=False)
        decoded = [
            None if ids is None else self.decode(ids.tolist()) for ids in id_arrays
        ]
        return pa.array(decoded, pa.binary())

    def round_trip_batch(self, texts: pa.Array, packed: bool = False) -> pa.Array:
        """Return each text's token ids, as a list or ``packed`` binary, and their decoded bytes."""
        ids = self.encode_batch(texts)
        decoded = self.decode_batch(ids)
        if packed:
            ids = arrays.pack(
                ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy()
            )
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    @cached_property
    def _leaves(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "leaves",
            pat_str=_STRIDING_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def encode_documents(documents: DataFrame, tokenizer: TreeTokenizer) -> DataFrame:
    """Add or replace a ``token_ids`` column with the encoding of each full text.

    Null and empty texts produce an empty list. Special token strings are encoded as ordinary text.
    Rows are encoded independently, so null ids and duplicate rows pass through and there is no
    shuffle.
    """
    encode_udf = make_batch_udf(
        documents.sparkSession, tokenizer.encode_batch, "array<int>"
    )
    # Mark the UDF nondeterministic so Spark does not rerun it for each downstream use of the ids.
    return documents.withColumn(
        "token_ids", encode_udf.asNondeterministic()(normalised_text())
    )


def decode_documents(encoded: DataFrame, tokenizer: TreeTokenizer) -> DataFrame:
    """Add or replace a ``decoded`` column with the bytes decoded from ``token_ids``.

    An empty list decodes to empty bytes and a null list to null. All ids must be in the vocabulary.
    """
    decode_udf = make_batch_udf(encoded.sparkSession, tokenizer.decode_batch, "binary")
    return encoded.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(
    documents: DataFrame, tokenizer: TreeTokenizer, packed: bool = False
) -> DataFrame:
    """Apply the equivalent of :func:`encode_documents` and :func:`decode_documents` in one UDF.

    Chaining them needs two Python workers per task; this needs one, and half the memory.
    With ``packed``, ``token_ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    result_type = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    round_trip = partial(tokenizer.round_trip_batch, packed=packed)
    result = make_batch_udf(documents.sparkSession, round_trip, result_type)(
        normalised_text()
    )
    return documents.withColumns(
        {name: result[name] for name in ("token_ids", "decoded")}
    )
