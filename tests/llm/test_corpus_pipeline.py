"""The pipeline from documents to packed sequences, on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from threadscope.llm import jobs


def test_stages_keep_columns_and_one_of_each_group(spark):
    folder = data_dir("odd")
    docs = start = jobs.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.cut_lineage(stage(spark, docs, folder))
        assert kept.columns == start.columns
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    assert docs.select("text").distinct().count() == docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.filter("start = 0").count() == docs.count()


def test_one_of_each_group_stays_when_files_are_split_anew(spark, workdir):
    # made-up texts, each in two copies
    texts = [f"text {i} has word{i} and thing{i} and no other{i} like it{i}" for i in range(40)]
    path = f"{workdir}/documents"
    spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[::-1])], "doc_id long, text string").repartition(
        8).write.parquet(path)
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.read.parquet(path), workdir)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert sorted(r.text for r in kept.collect()) == sorted(texts)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_stages_keep_columns_with_names_of_their_own(spark):
    # extra columns named like those that stages add
    extra = ["_evidence", "_site", "site_quality", "evidence", "site", "row", "found", "_found", "place", "_row", "document"]
    folder = data_dir("sf0.001")
    docs = jobs.table(spark, folder, "documents").withColumns({name: F.lit(name) for name in extra})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, folder))
        assert docs.select(*extra).distinct().collect() == [tuple(extra)]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() > 0


def test_stages_take_empty_tables_and_null_texts(spark):
    folder = data_dir("sf0.001")
    docs = jobs.table(spark, folder, "documents")
    nulls = docs.limit(3).select("doc_id", *[F.lit(None).cast(kind).alias(name) for name, kind in docs.dtypes[1:]])
    for table in (docs.where("false"), nulls):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, table, folder)
            assert name == "packing" or found.columns == docs.columns
            assert name == "packing" or found.count() <= table.count()
