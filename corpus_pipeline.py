"""From raw documents to token ids: the corpus operators one after another.

Each stage takes all documents that the one before it kept, and returns the columns of the
documents table; the last returns token ids.  Every result is written before the next stage
starts, so a lost executor repeats a part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import benchmark_leaks, byte_pairs, languages, repeated_lines, similar_documents
from riskmart.llm.texts import stored, work_folder
from riskmart.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't in ``ids``; those without an id stay."""
    return docs.join(ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def fill_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without any letter and names the language of those that have no label.

    If no document has a label, there is nothing to learn languages from, and ``lang`` stays null.
    """
    model = languages.fit_languages(docs)
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify_languages(lettered.withColumn("_row", F.struct(*docs.columns)), model, carry="_row")
    told = F.when(F.col("lang_pred") != languages.UNKNOWN, F.col("lang_pred"))
    return found.select(told.alias("_told"), "_row.*").withColumn("lang", F.coalesce("lang", "_told")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that five or more documents share out of all but one of them."""
    kept = repeated_lines.drop_repeated_lines(docs.withColumn("_row", F.struct(*(c for c in docs.columns if c != "text"))), carry="_row")
    return kept.select("text", "_row.*").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    groups = similar_documents.similar_documents(docs)
    return _without(docs, groups.groupBy("doc_id").agg(F.min("component_id").alias("first")).where("first < doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return _without(docs, benchmark_leaks.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language identification", fill_languages),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_folder(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
