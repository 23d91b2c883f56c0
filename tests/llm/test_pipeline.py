"""The stages from raw documents to training sequences."""

import corpus_pipeline
import pytest
from corpus import SCHEMA, documents
from pyspark.sql import functions as F


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct_texts, corpus_pipeline.distinct_contents, corpus_pipeline.weighted_sources])
def test_stages_survive_a_change_of_partitions(spark, scratch, stage):
    documents(spark).repartition(6).write.parquet(f"{scratch}/documents")
    docs = spark.read.parquet(f"{scratch}/documents")
    ids = lambda rows: sorted(str(r.doc_id) for r in rows.select("doc_id").collect())
    expected = ids(stage(spark, docs, scratch))
    later = stage(spark, docs, scratch)
    # As if the cluster had lost its other cores before the last job.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert ids(later) == expected
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_stages_keep_columns_and_treat_repeated_rows_as_one_text(spark):
    # Made-up rows: two alike in every column, one with an equal text, one near copy, and names that stages use.
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(7, text, "x", "s", "a", "r")] * 2 + [(3, text.upper(), "x", "s", "b", "r"), (5, text + " more", "x", "s", "c", "r"), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"digest": "row_key_0", "row": "_copy"})
    distinct = corpus_pipeline.distinct_texts(spark, docs, "")
    assert distinct.columns == docs.columns
    assert sorted(str(r.doc_id) for r in distinct.collect()) == ["5", "7", "None"]
    near = corpus_pipeline.distinct_contents(spark, docs, "")
    assert sorted((str(r.doc_id), r.row_key_0) for r in near.collect()) == [("3", "b"), ("None", None)]
    mixed = corpus_pipeline.weighted_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.filter(F.col("doc_id").isNotNull()).count() > 3


def test_an_empty_table_passes_through_all_stages(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
