"""The corpus operators as queries over a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import benchmark_leaks, byte_pairs, fingerprints, languages, quality, repeated_lines, repeated_passages, shards, similar_documents, token_counts, toxicity
from riskmart.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: str):
    return F.sha2(F.encode(text, "UTF-8"), 256)


def token_counts_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to plan training budgets and find texts over the context length."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def shuffled_shards_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over 24 shards."""
    return shards.shuffled_shards(read_table(spark, data_dir, "documents"), 24)


def token_round_trip_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the text."""
    coded = byte_pairs.encode_texts(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))


def repeated_lines_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that five or more documents share."""
    kept = repeated_lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def _fold(folds: int):
    """The fold of a document: its id's checksum decides, so it never depends on the other rows."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % folds


def languages_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three of four folds of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    model = languages.fit_languages(docs.where(_fold(4) != 2))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def fingerprints_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, to see how edits show."""
    found = fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", _sha256("edited").alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next", "n_shingles")


def benchmark_leaks_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return benchmark_leaks.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_documents_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest id."""
    return similar_documents.similar_documents(read_table(spark, data_dir, "documents"))


def toxicity_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four of five folds of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    texts, labels = toxicity.labelled_sample(docs.where(_fold(5) != 0), read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(texts, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def repeated_passages_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes that earlier documents hold."""
    kept = repeated_passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from four of five folds of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    texts, labels = quality.labelled_sample(docs.where(_fold(5) != 0), read_table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, quality.fit_quality(texts, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "bad_lines")
