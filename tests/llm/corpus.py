"""Helpers for small test document tables. All texts, insults and sources are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key rank node copies kept keep_id document site line col pos position words uses cut label "
    "draw content tags score Toxicity quality n_tokens n_words removed_lines token_ids decoded "
    "fingerprint first row root rate posteriors shard block start part"
).split()

# Text fragments that exercise the special cases of the byte-level pre-tokenization regex.
_FRAGMENTS = [
    *"'sltrevda 1.=\n\t\r\x1c\xa0　é雑😀",
    "'ll",
    "the",
    "ing",
    "a" * 9,
    " " * 6,
]
EDGE_CASE_TEXTS = (
    st.lists(st.sampled_from(_FRAGMENTS), max_size=80).map("".join) | st.text()
)


def make_doc(doc_id: int | None, text: str | None, source="a", lang="en") -> tuple:
    """Build a row for the documents table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")}
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def generate_text(
    seed: object, num_words: int = 80, syllables: str = "ba de ki lo mu ne ra so ti vu"
) -> str:
    """Generate a text of random words with one to three syllables each."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


LONG_TEXT = "\n".join(generate_text(seed, 12) for seed in range(20_000))

EDGE_CASE_ROWS = [
    make_doc(900, None),
    make_doc(901, ""),
    make_doc(902, " \t\r\n\v\f"),
    make_doc(903, "One", source=None, lang=None),
    make_doc(
        904,
        "ÉCOLE 雑穀\N{NO-BREAK SPACE}😀 a\x00b\x1c <|endoftext|>\r\nit's  done \n\n",
    ),
    make_doc(905, generate_text("repeated")),
    make_doc(905, generate_text("repeated")),
    make_doc(905, generate_text("same id")),
    make_doc(None, generate_text("no id")),
    make_doc(None, generate_text("repeated")),
    make_doc(-(2**63), "two words"),
    make_doc(2**63 - 1, LONG_TEXT),
    (None,) * 5,
]
