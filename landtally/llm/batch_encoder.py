"""Encoding batches of texts with the ``tokenizers`` library, which sees only the new words.

A byte-level tokenizer never merges across a boundary of its split pattern. Texts are cut at such
boundaries into *words*, whose ids are looked up in a cache of fixed size.
"""

import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from landtally.llm import arrays

_SLOT_BITS = 22
_POOL_IDS = 1 << 23
_KEY_BYTES = 15
_WORDS_PER_CALL = 128


def _build_byte_flags(marks: dict[str, int]) -> bytes:
    table = bytearray(256)
    for characters, mark in marks.items():
        for byte in characters.encode():
            table[byte] = mark
    return bytes(table)


# The split pattern always cuts between two bytes whose marks share a bit: after a visible character
# before white space, and after a letter or digit before punctuation.
_BYTE_FLAGS_BEFORE = _build_byte_flags(
    {string.ascii_letters + string.digits: 0b11, string.punctuation: 0b01}
)
_BYTE_FLAGS_AFTER = _build_byte_flags(
    {string.whitespace: 0b01, string.punctuation: 0b10}
)
# Two-byte characters from this first byte on are visible too.
_VISIBLE_LEAD_BYTE = 0xC3


class BatchEncoder:
    """A tokenizer file's encoder, without added special tokens, truncation or padding.

    Spellings of special tokens in a text are ordinary text, so no document can forge one.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _encodes_words_separately(json.loads(self._definition))

    def __getstate__(self) -> dict:
        """Leave the cache behind, and the tokenizer, which would lose its settings on the way."""
        return {"_definition": self._definition, "_by_word": self._by_word}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text's ids."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, offsets = arrays.raw_bytes(texts)
        is_bound = _find_safe_boundaries(data)
        is_bound[offsets] = True
        bounds = np.flatnonzero(is_bound)

        keys = _word_keys(data, bounds)
        starts, counts = self._cache.find(keys)
        missed = np.flatnonzero(counts == 0)
        new = arrays.pack(data, bounds).take(missed).dictionary_encode()
        new_ids, new_offsets = self._encode_words(new.dictionary)
        numbers = new.indices.to_numpy()
        starts[missed] = self._cache.store(new_ids) + new_offsets[numbers]
        counts[missed] = np.diff(new_offsets)[numbers]
        ids = self._cache.pool.take(arrays.ranges(starts, counts))
        self._cache.remember(keys[:, missed], starts[missed], counts[missed])
        return ids, arrays.sizes_to_offsets(counts)[np.searchsorted(bounds, offsets)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per call, in a row wherever the split pattern parts them again."""
        data, offsets = arrays.raw_bytes(words)
        apart = ~_find_safe_boundaries(data)[offsets]
        apart[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(arrays.pack(data, offsets[apart]).view(pa.string()))
        return ids, np.searchsorted(
            arrays.sizes_to_offsets(self._token_bytes[ids]), offsets
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        lists = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core; the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The length of each token. A byte-level vocabulary spells a byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache()


class _WordCache:
    """Where in ``pool`` the ids of recent words are. A word evicts the one in its hash slot."""

    def __init__(self):
        self.pool = np.empty(_POOL_IDS, "<u4")
        self._used = 0
        # Per slot: the two halves of a word's key, and its start in the pool with its count.
        self._slots = np.zeros((1 << _SLOT_BITS, 3), np.uint64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start and the count of each word's ids. The count of an unknown word is zero."""
        low, high, places = self._slots.take(_hash_to_slots(keys), axis=0).T
        places = (places * ((low == keys[0]) & (high == keys[1]))).view(np.int64)
        return places >> 8, places & 0xFF

    def store(self, ids: np.ndarray) -> int:
        """Add ids to the pool, and return where they start."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self.pool):
            self.pool = np.resize(self.pool, self._used)
        self.pool[start : self._used] = ids
        return start

    def remember(
        self, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Enter the words that fit into their keys, or start afresh if the pool is full."""
        if self._used >= _POOL_IDS:
            self._slots.fill(0)
            self._used = 0
            return
        fitting = np.flatnonzero(keys[1] >> 56 <= _KEY_BYTES)
        slots, firsts = np.unique(_hash_to_slots(keys[:, fitting]), return_index=True)
        entries = np.column_stack([*keys, (starts << 8 | counts).view(np.uint64)])
        self._slots[slots] = entries[fitting[firsts]]


def _encodes_words_separately(definition: dict) -> bool:
    """Whether the tokenizer does nothing to a text but cut it by the byte-level split pattern."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """For each position in UTF-8 text, whether the split pattern cuts there in any context."""
    text = data.tobytes()
    before = np.frombuffer(text.translate(_BYTE_FLAGS_BEFORE), np.uint8).copy()
    before[1:] |= data[:-1] >= _VISIBLE_LEAD_BYTE
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[1:-1] = (
        before[:-1] & np.frombuffer(text.translate(_BYTE_FLAGS_AFTER), np.uint8)[1:]
    )
    return is_bound


def _word_keys(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two rows of 64-bit numbers that hold each word's first ``_KEY_BYTES`` and its length."""
    starts = bounds[:-1]
    sizes = np.minimum(np.diff(bounds), _KEY_BYTES + 1)
    keys = np.empty((2, len(starts)), np.uint64)
    keys[0], keys[1] = arrays.load_uint64_prefixes(data, starts, sizes), sizes << 56
    long = np.flatnonzero(sizes > 8)
    keys[1, long] |= arrays.load_uint64_prefixes(
        data, starts[long] + 8, np.minimum(sizes[long] - 8, 7)
    )
    return keys


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    hashes = (
        keys[0] + (keys[1] ^ (keys[1] >> 32)) * arrays.GOLDEN_GAMMA
    ) * arrays.GOLDEN_GAMMA
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)
