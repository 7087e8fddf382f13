"""Tests that processing texts in chunks bounds worker memory without changing the results."""

import multiprocessing
import resource
from concurrent.futures import ProcessPoolExecutor
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landtally.llm import arrays, domains, quality_rules, simhash, toxicity
from landtally.llm.quality_features import extract_document_features

TEXTS = st.lists(st.text("abA é雑.# \n\t", max_size=60), min_size=1, max_size=4)


def quality_features(texts):
    return extract_document_features(texts, pa.array([["tag"]] * len(texts))).to_arrow()


def toxicity_scores(texts):
    buckets = np.arange(0, 1 << 22, 2048)
    return toxicity.ToxicityModel(
        buckets, np.sin(buckets), np.cos(buckets)
    ).probabilities(texts)


FUNCTIONS = {
    "domain features": domains._extract_feature_lists,
    "fingerprints": partial(simhash._compute_fingerprints, shingle_words=3),
    "quality features": quality_features,
    "quality measures": quality_rules._compute_batch_metrics,
    "toxicity": toxicity_scores,
}


def extra_megabytes(name, path):
    """Return the increase in peak RSS (MB) from running the named function on the text at ``path``."""
    text_bytes = np.fromfile(path, np.uint8)
    texts = arrays.pack(text_bytes, [0, len(text_bytes)]).view(pa.string())
    FUNCTIONS[name](pa.array(["a short text to load the code"]))
    baseline_rss = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    FUNCTIONS[name](texts)
    return (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - baseline_rss) / 1024


@pytest.mark.parametrize("name", [name for name in FUNCTIONS if name != "toxicity"])
@settings(deadline=None, max_examples=50)
@given(TEXTS, st.integers(1, 9))
def test_results_are_independent_of_chunk_size(name, texts, chunk_size):
    expected = FUNCTIONS[name](pa.array(texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "CHUNK_BYTES", chunk_size)
        assert FUNCTIONS[name](pa.array(["skipped", *texts])[1:]) == expected


@given(TEXTS.map("".join), st.integers(1, 9))
def test_each_character_ngram_is_in_exactly_one_chunk(text, chunk_size):
    (expected,) = toxicity._ngram_buckets(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_CHUNK_CHARACTERS", chunk_size)
        assert sorted(np.concatenate([*toxicity._ngram_buckets(text)])) == sorted(
            expected
        )


def test_20_mb_text_increases_peak_memory_by_less_than_200_mb(tmp_path):
    alphabet = np.frombuffer(b"etaoinshrdlucmfw    " * 4 + b"\n", np.uint8)
    np.random.default_rng(0).choice(alphabet, 20_000_000).tofile(tmp_path / "text")
    mp_context = multiprocessing.get_context("forkserver")
    with ProcessPoolExecutor(len(FUNCTIONS), mp_context, max_tasks_per_child=1) as pool:
        futures = {
            name: pool.submit(extra_megabytes, name, tmp_path / "text")
            for name in FUNCTIONS
        }
    assert {
        name: future.result()
        for name, future in futures.items()
        if future.result() >= 200
    } == {}
