"""The text operators applied to a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``
and, where needed, ``labels.parquet``, and returns one row per document unless
it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlebridge.llm import (
    exact_dedup,
    language,
    mixing,
    ngram_join,
    packing,
    perplexity,
    personal_data,
    quality,
    text_rules,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The contents of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _fold(parts: int) -> Column:
    """The part of a fixed split that a document belongs to, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labels."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(_fold(4) != 2)
    scores = quality.score_quality(docs, quality.train_quality(docs, labels))
    return scores.select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the table."""
    docs = _documents(spark, tables_dir)
    model = language.train_languages(docs.filter(_fold(3) != 1))
    found = language.identify_languages(docs, model)
    return found.withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surviving document of every group of equal texts."""
    found = exact_dedup.exact_duplicates(_documents(spark, tables_dir))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mixed = mixing.mix_sources(_documents(spark, tables_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, one row per piece."""
    return packing.pack_documents(_documents(spark, tables_dir), tokenizer_file())


def packed_id_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences themselves as binary matrices, one row per 64 sequences."""
    return packing.packed_matrices(_documents(spark, tables_dir), tokenizer_file())


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return ngram_join.ngram_components(_documents(spark, tables_dir))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(_documents(spark, tables_dir))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("found_text", 256).alias("base_sha256"), "spans"
    )


def likeness_to_good_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document reads like those labelled as good than like the whole corpus."""
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").filter("quality = 1 and toxic = 0")
    return perplexity.cross_entropy_difference(_documents(spark, tables_dir), good)


def prose_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's words, symbols and repetitions, and whether it compresses like prose."""
    return text_rules.judge_texts(_documents(spark, tables_dir))
