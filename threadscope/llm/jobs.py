"""The corpus operators applied to a folder of landed tables.

Every job takes (spark, folder) and reads whole tables; ``folder`` holds
``documents``, ``labels``, ``conversations`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from threadscope.llm import (
    bm25, byte_pairs, jaccard, language_id, language_model, neighbours, packing, quality, secret_scan,
    token_files, tokenization)
from threadscope.session import workspace

VOCABULARY_FILE = "byte_bpe_50k.json"


def vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, or in ``TOKENIZER_DIR``."""
    return tokenization.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with little padding."""
    documents = table(spark, folder, "documents")
    return packing.pack_sequences(documents, "doc_id",
                                  tokenization.token_ids(F.col("text"), vocabulary(), end=1))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-pair ids and decoded again, as digests."""
    words = vocabulary()
    coded = table(spark, folder, "documents").select("doc_id", byte_pairs.encode_text(F.col("text"), words).alias("ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(byte_pairs.decode_text(F.col("ids"), words).cast("binary"), 256).alias("decoded_sha256"))


def token_file_entries(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to binary token files and listed from those files."""
    words = vocabulary()
    path = workspace(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), "doc_id",
                                  lambda texts: tokenization.closed_ids(texts, words, end=2), "text", path)
    return token_files.read_token_files(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, from its text and its site, and whether to keep it."""
    documents = table(spark, folder, "documents")
    classifier = quality.train_classifier(documents, table(spark, folder, "labels"))
    return (quality.score_quality(documents, classifier)
            .select("doc_id", "site_quality.*", (F.col("site_quality.score") >= quality.KEEP).alias("keep")))


# One document in five, by a checksum of its id, teaches nothing and shows how
# well unseen documents are told apart.
def _held_out(parts: int, part: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = table(spark, folder, "documents")
    held_out = _held_out(5, 0)
    profiles = language_id.learn_profiles(documents.filter(~held_out), "text", "lang")
    return (documents.select("doc_id", held_out.alias("held_out"),
                             language_id.identify(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    F.col("found.likeness").alias("score")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shingle count and its group of similar documents."""
    return jaccard.similar_components(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is to a model learned from six sevenths of them."""
    documents = table(spark, folder, "documents")
    held_out = _held_out(7, 2)
    model = language_model.learn(documents.filter(~held_out))
    return language_model.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like every twentieth one, by its whole text."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return bm25.search(documents, documents.filter(F.col("doc_id") % 20 == 0))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """All secrets in every document, by kind and place. Copies are scanned once."""
    found = secret_scan.scan(table(spark, folder, "documents"), ["doc_id"], "text", workspace(spark, "secret-ledger"))
    kinds = [rule.kind for rule in secret_scan.RULES]
    spans = secret_scan.spelled(F.col("secrets"))
    return found.select("path.doc_id", *[secret_scan.count_of(F.col("secrets"), k).alias(f"n_{k}") for k in kinds],
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
