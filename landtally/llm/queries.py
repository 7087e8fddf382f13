"""Queries that run each operator with production settings on all documents in a data directory."""

import os
import warnings
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    crc32,
    element_at,
    length,
    lit,
    sha2,
    sqrt,
)

from landtally.errors import SettingsError
from landtally.llm.batch_encoder import BatchEncoder
from landtally.llm.bpe import TreeTokenizer, encode_and_decode
from landtally.llm.collocations import find_collocations
from landtally.llm.documents import read_documents, read_labels, normalised_text
from landtally.llm.domains import train_domain_classifier
from landtally.llm.exact_dedup import find_exact_duplicates
from landtally.llm.fill_in_middle import apply_fim_transform, restore_original_text
from landtally.llm.language_model import score_likelihood
from landtally.llm.line_dedup import remove_boilerplate
from landtally.llm.mixing import Mixture, fit_mixture, assign_sampling_rates
from landtally.llm.ngrams import count_ngrams
from landtally.llm.quality_classifier import score_quality, train_quality_model
from landtally.llm.quality_rules import QUALITY_METRICS, apply_quality_rules
from landtally.llm.sharding import read_shards, record_size, write_shards
from landtally.llm.simhash import find_near_duplicates
from landtally.llm.token_store import read_token_store, write_token_store
from landtally.llm.toxicity import score_toxicity, train_toxicity_model
from landtally.storage.workspace import work_folder

DECISION_THRESHOLD = 0.5
QUALITY_METADATA = ("n_chars",)
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
END_OF_DOCUMENT = 2


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the lines shared by five or more sources removed."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "removed_lines", "removed_words")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a bigram model trained on six of seven folds."""
    documents = read_documents(spark, data_dir)
    held_out = _is_in_fold(2, folds=7)
    ngram_counts = count_ngrams(documents.where(~held_out))
    return score_likelihood(documents, ngram_counts).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(ngram_counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    documents = read_documents(spark, data_dir)
    held_out = _is_in_fold(0, folds=5)
    model = train_toxicity_model(
        documents, read_labels(spark, data_dir).where(~held_out)
    )
    return _select_predictions(score_toxicity(documents, model), "toxicity", held_out)


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    documents = read_documents(spark, data_dir)
    return encode_and_decode(documents, load_byte_bpe_tokenizer(), packed=True).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copy count in the target mix."""
    documents = read_documents(spark, data_dir)
    mixture = fit_language_mixture(documents)
    domains = array(*map(lit, mixture.classifier.domains)).cast("array<string>")
    top_domain_index = array_position("posteriors", array_max("posteriors")).cast("int")
    return assign_sampling_rates(documents, mixture).select(
        "doc_id",
        "source",
        "n_tokens",
        element_at(domains, top_domain_index).alias("domain"),
        "posteriors",
        "rate",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of three folds from training."""
    documents = read_documents(spark, data_dir)
    held_out = _is_in_fold(1, folds=3)
    labels = read_labels(spark, data_dir).where(~held_out)
    model = train_quality_model(documents, labels, metadata=QUALITY_METADATA)
    return _select_predictions(score_quality(documents, model), "quality", held_out)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter flags and template removal counts."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "depleted",
        "removed_lines",
        "removed_words",
    )


def token_store_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets and checksums."""
    path = work_folder(spark, "tokens")
    encoder = BatchEncoder(get_tokenizer_path("byte_bpe_50k.json"))
    write_token_store(read_documents(spark, data_dir), path, encoder, END_OF_DOCUMENT)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 40 size-balanced shards and read back their shards and positions."""
    path = work_folder(spark, "shards")
    write_shards(read_documents(spark, data_dir), path, n_shards=40)
    return read_shards(spark, path).select(
        "doc_id",
        record_size(),
        crc32(normalised_text().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 two- or three-word collocations with 10 or more occurrences."""
    return find_collocations(
        read_documents(spark, data_dir), min_count=10, max_words=3, top=2000
    )


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM split points and digests of its transformed and restored text."""
    return apply_fim_transform(read_documents(spark, data_dir)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_original_text(), 256).alias("restored_sha256"),
    )


def fit_language_mixture(documents: DataFrame) -> Mixture:
    """Fit sampling rates that target ``LANGUAGE_WEIGHTS``, using the ``lang`` column as labels.

    Each source's target share is proportional to the square root of its token count. This
    downweights a dominant source, whereas equal shares would heavily oversample the smallest ones.

    Languages without a weight are dropped. Warnings are issued for dropped languages, missed
    targets and heavily oversampled documents.
    """
    classifier = train_domain_classifier(
        documents, documents, "lang", list(LANGUAGE_WEIGHTS)
    )
    mixture = fit_mixture(
        documents,
        classifier,
        LANGUAGE_WEIGHTS,
        source_weight=lambda _, tokens: sqrt(tokens),
    )
    for message in mixture.concerns():
        warnings.warn(message, stacklevel=2)
    return mixture


def load_byte_bpe_tokenizer() -> TreeTokenizer:
    """Load the byte-level BPE tokenizer with 50,256 ranks."""
    return TreeTokenizer.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def get_tokenizer_path(name: str) -> Path:
    """Resolve a vocabulary file name against the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def _is_in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, score: str, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score).alias("score"),
        (col(score) >= DECISION_THRESHOLD).cast("int").alias("predicted"),
    )
