"""Data-quality checks: landing validation and the bounded sink contract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from .enrich import distinct_comments, lookup_name

TEXT_LIMIT = 255
BOUNDED_COLUMNS = ("id", "title", "author")


def check_sink_contract(rows: DataFrame, limit: int = TEXT_LIMIT, columns=BOUNDED_COLUMNS) -> DataFrame:
    """Flag rows whose text columns fit a ``limit``-character table.

    ``accepted`` is true when each column is null or at most ``limit`` code
    points; ``reason`` lists the offending columns in order, joined by ','.
    Every input row appears exactly once.
    """
    too_long = [F.when(F.length(c) > limit, F.lit(c)) for c in columns]
    reason = F.concat_ws(",", *too_long)
    return (rows.withColumn("reason", F.when(reason != "", reason))
            .withColumn("accepted", F.col("reason").isNull()))


def _excess_copies(df: DataFrame) -> DataFrame:
    """Rows beyond the first copy of identical rows."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("v")))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("v"))


def validate_landing(listings: DataFrame, authors: DataFrame, comments: DataFrame,
                     communities: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per fixed check with the number of rows breaking it (every copy
    of a repeated row counts).

    The large tables are read twice each: once for exact-copy counts, once
    for all other checks fused into a single aggregation after the lookups.
    """
    names = communities.select(F.col("display_name").alias("_cn"), F.lit(1).alias("_known_c")).distinct()
    author_names = authors.select(F.col("name").alias("_an"), F.lit(1).alias("_known_a")).distinct()
    parents = (distinct_comments(comments)
               .select(F.col("comment_id").alias("_pid"), F.col("submission_id").alias("_psid")))

    lst = (listings.join(names, F.col("community") == F.col("_cn"), "left")
           .join(author_names, lookup_name("author", "id") == F.col("_an"), "left"))
    lst_counts = lst.agg(
        F.count(F.when(F.col("_known_c").isNull(), 1)).alias("unknown_community"),
        F.count(F.when(F.col("author").isNull(), 1)).alias("null_author"),
        F.count(F.when(F.col("author").isNotNull() & F.col("_known_a").isNull(), 1)).alias("unknown_author"),
        F.count(F.when(F.length("title") > TEXT_LIMIT, 1)).alias("long_title"))
    # Top-level comments look up themselves: as nulls they would all meet in one task.
    com = comments.join(parents, F.coalesce("parent_id", "comment_id") == F.col("_pid"), "left")
    com_counts = com.agg(
        F.count(F.when(F.col("parent_id").isNotNull() & F.col("_pid").isNull(), 1)).alias("missing_parent"),
        F.count(F.when(F.col("parent_id").isNotNull() & (F.col("_psid") != F.col("submission_id")), 1))
        .alias("cross_post_parent"))
    rule_counts = (rules.join(names, F.col("community") == F.col("_cn"), "left")
                   .agg(F.count(F.when(F.col("_known_c").isNull(), 1)).alias("unknown_community")))
    ruled = rules.select(F.col("community").alias("_rc")).distinct()
    no_rules = (communities.join(ruled, F.col("display_name") == F.col("_rc"), "left_anti")
                .agg(F.count(F.lit(1)).alias("no_rules")))

    def rows(df: DataFrame, table: str, checks: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                     F.col(c).cast("bigint").alias("violations")) for c in checks])).alias("r")).select("r.*")

    parts = [
        rows(_excess_copies(listings).withColumnRenamed("v", "duplicate_row"), "listings", ["duplicate_row"]),
        rows(lst_counts, "listings", ["unknown_community", "null_author", "unknown_author", "long_title"]),
        rows(_excess_copies(comments).withColumnRenamed("v", "duplicate_row"), "comments", ["duplicate_row"]),
        rows(com_counts, "comments", ["missing_parent", "cross_post_parent"]),
        rows(rule_counts, "rules", ["unknown_community"]),
        rows(no_rules, "communities", ["no_rules"]),
    ]
    return reduce(DataFrame.unionByName, parts)
