"""Corpus preprocessing pipeline: filter, strip boilerplate, deduplicate, mix and tokenize.

Each stage takes a Spark session, the output of the previous stage, and the data directory.
All but the last return only the five columns of the document table. Null text is treated as
empty, other nulls pass through, and empty input produces empty output. No stage truncates or
skips a document because of its length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from landtally.llm import queries
from landtally.llm.bpe import encode_and_decode
from landtally.llm.documents import (
    DOCUMENT_COLUMNS,
    has_words,
    read_documents,
    read_labels,
    normalised_text,
)
from landtally.llm.line_dedup import remove_boilerplate
from landtally.llm.mixing import mix_documents
from landtally.llm.quality_classifier import score_quality, train_quality_model
from landtally.llm.simhash import drop_near_duplicates
from landtally.llm.tables import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels in ``sf_dir``.

    Long texts are scored in full, in chunks. Duplicate rows are kept or dropped together. If no
    document is labelled, all are kept.
    """
    labels = read_labels(spark, sf_dir)
    model = train_quality_model(docs, labels, metadata=queries.QUALITY_METADATA)
    accepted = score_quality(docs, model).where(
        col("quality") >= queries.DECISION_THRESHOLD
    )
    return accepted.select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines common to many sources and update ``n_chars`` for the modified texts.

    Rows with no words left are dropped, including those that had none to begin with. Long texts
    are scanned in full. Duplicate rows do not inflate line frequencies and get the same result.
    """
    n_chars = when(col("removed_lines") > 0, length("text")).otherwise(col("n_chars"))
    stripped = remove_boilerplate(docs).where(has_words())
    return stripped.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Exact duplicates count as near-duplicates, and all texts without words form one cluster.
    Fingerprints use every shingle, regardless of text length.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target token share of each language and source.

    A missing ``lang`` is inferred from the text. If no document has one, only sources are mixed.
    Languages without a weight are dropped with a warning; missed targets and heavy upsampling also
    trigger warnings. Texts without words are kept once. All tokens of a long text are counted.
    Duplicate rows are counted separately and get the same number of copies.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_documents(docs, queries.fit_language_mixture(docs))


def encode_to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and flag whether the encoding round-trips.

    Long texts are not truncated and duplicate rows are each encoded. Null text yields no ids.
    """
    return encode_and_decode(docs, queries.load_byte_bpe_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == normalised_text().cast("binary")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("mixing", mix_to_targets),
    ("byte_bpe", encode_to_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
