"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept; what it returns is written as
Parquet and read back as the next stage's ``docs``.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlebridge.llm import exact_dedup, language, mixing, ngram_join, packing
from candlebridge.llm.common import saved
from candlebridge.llm.queries import tokenizer_file


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that names each row by its id and contents, and that column's name.

    Whatever the cluster, a row has the same key; rows that are alike in every
    column share one.
    """
    taken = {c.lower() for c in docs.columns}
    key = next(k for i in range(len(taken) + 1) if (k := f"row_key_{i}") not in taken)
    plain = [f"`{c}`" for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    return docs.withColumn(key, F.struct(F.col("doc_id").alias("id"), F.xxhash64(*plain).alias("hash"))), key


def _taken(rows: DataFrame, found: DataFrame, key: str, copies: Column) -> DataFrame:
    """The rows as often as ``copies``, an aggregate over ``found`` per key, says, without the key."""
    chosen = found.groupBy(key).agg(F.struct(copies.cast("int").alias("copies"), F.count("*").alias("alike")).alias(f"{key}_n"))
    chosen = saved(chosen.filter(F.col(f"{key}_n.copies") > 0), "chosen")
    joined, alike = rows.join(chosen, key), F.col(f"{key}_n.alike") > 1
    if not chosen.filter(alike).isEmpty():
        joined = joined.filter(~alike).unionByName(joined.filter(alike).dropDuplicates([key]))
    times = F.explode(F.array_repeat(F.lit(0), F.col(f"{key}_n.copies"))).alias(f"{key}_n")
    return joined.select(*[f"`{c}`" for c in rows.columns if c != key], times).drop(f"{key}_n")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language a model trained on this table does not recognise."""
    return language.in_known_languages(docs, language.train_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, that with the largest id."""
    rows, key = _with_key(docs)
    found = exact_dedup.exact_duplicates(rows.select(key, "text"), key)
    return _taken(rows, found, key, F.count_if("kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    rows, key = _with_key(docs)
    found = ngram_join.ngram_components(rows.select(key, "text"), id_col=key)
    return _taken(rows, found, key, F.max((F.col(key) == F.col("component_id")).cast("int")))


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for; repeats are repeated rows."""
    rows, key = _with_key(docs)
    mixed = mixing.mix_sources(rows.select(key, "text", "source"), id_col=key)
    return _taken(rows, mixed, key, F.sum("copies"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences, one row per piece."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("exact_copies", distinct_texts),
    ("near_copies", distinct_contents),
    ("source_mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
