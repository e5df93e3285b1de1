"""From raw documents to packed training sequences.

Four stages, each a function of (spark, docs, folder). ``docs`` has the columns of
the ``documents`` table and so has every stage's result but the last, which lists
the pieces of the packed sequences. ``run`` writes each result to the shared
folder and reads it back, so a lost executor repeats part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadscope.llm import jaccard, jobs, language_id, packing, quality, tokenization
from threadscope.session import cut_lineage


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole rows as one column ``document``, beside the columns a stage works on, so
    that columns which stages add never meet others of the same name."""
    return docs.select(F.struct("*").alias("document"), *columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality score, their text's and their site's, rejects."""
    classifier = quality.train_classifier(docs, jobs.table(spark, folder, "labels"))
    scored = quality.score_quality(_packed(docs, "text", "source", "lang"), classifier)
    return scored.filter(F.col("site_quality.score") >= quality.KEEP).select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the corpus."""
    profiles = language_id.learn_profiles(docs, "text", "lang")
    found = _packed(docs, "text").withColumn("found", language_id.identify(F.col("text"), profiles))
    return found.filter((F.col("found.language") != language_id.UNKNOWN)
                        & (F.col("found.likeness") >= language_id.LIKE)).select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows are told apart by their place in the table, so repeated or missing
    document ids do no harm; documents without words all stay. The numbers are
    written once: a second reading may split the files elsewhere.
    """
    placed = cut_lineage(_packed(docs).withColumn("place", F.monotonically_increasing_id()))
    texts = placed.select("place", F.col("document.text").alias("text"))
    first = (jaccard.similar_components(texts, "place", "text")
             .filter("doc_id = component_id").select(F.col("doc_id").alias("place")))
    return placed.join(first, "place", "left_semi").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_sequences(
        docs, "doc_id", tokenization.token_ids(F.col("text"), jobs.vocabulary(), end=1))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
