"""From landed listings to full submission records and community profiles.

The poller's per-post lookups (author karma, comment-tree walks) become joins
and aggregations over the landed tables, so every post is enriched by one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


LISTING_KEY = ["poll_id", "community", "hot_rank"]
# Communities the poller watches by default (exact, case-sensitive names).
WATCHED = ("TerraceTalk", "OffsideWire")


def distinct_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Listing rows with landing copies removed, keeping the key (poll,
    community, rank) and ``columns`` (all columns when none are named).

    Rows equal in the key are identical copies, so they stay identical under
    any projection that keeps the key: a plain hash-based ``distinct`` over
    just the needed columns removes them, reading nothing else.
    """
    if columns:
        keep = LISTING_KEY + [c for c in dict.fromkeys(columns) if c not in LISTING_KEY]
        listings = listings.select(*keep)
    return listings.distinct()


def filter_communities(df: DataFrame, names, column: str = "community") -> DataFrame:
    """Keep rows of the watched communities (exact names). An empty list keeps nothing."""
    names = list(names)
    if not names:
        return df.limit(0)
    return df.where(F.col(column).isin(names))


def hot_top_n(listings: DataFrame, n: int = 10, *columns: str) -> DataFrame:
    """The first ``n`` rows of each (poll, community) listing by hot rank,
    ties by post id. Copies are removed on the way.

    Copies are dropped first, with map-side de-duplication, so even a mass of
    copies of one row never reaches a single task; the window then sees each
    listing once, and Spark's group limit trims it to ``n`` rows before the
    sort. With ``columns``, only those (plus the key and id) are read and kept.
    """
    w = Window.partitionBy("poll_id", "community").orderBy("hot_rank", "id")
    rows = distinct_listings(listings, "id", *columns) if columns else distinct_listings(listings)
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def distinct_comments(comments: DataFrame) -> DataFrame:
    """One row per comment id. Rows equal in comment_id are identical copies,
    so a hash-based ``distinct`` over the three columns removes them."""
    return comments.select("comment_id", "submission_id", "parent_id").distinct()


def thread_depth_counts(comments: DataFrame) -> DataFrame:
    """Per post: top-level comments, and direct replies to those top-level
    comments within the same post.

    Each comment is keyed by the node it speaks about: a top-level comment by
    itself, a reply by its parent. One aggregation over (post, node) then tells
    whether the node is a top-level comment of the post and how many replies
    it has, so no join is needed and a parent with a huge number of replies is
    reduced by partial aggregation before the shuffle.
    """
    c = distinct_comments(comments)
    top = F.col("parent_id").isNull()
    per_node = (c.groupBy("submission_id", F.coalesce("parent_id", "comment_id").alias("node"))
                .agg(F.max(top.cast("int")).alias("is_top"),
                     F.count(F.when(~top, 1)).alias("replies")))
    return (per_node.groupBy("submission_id")
            .agg(F.sum("is_top").cast("int").alias("first_level"),
                 F.coalesce(F.sum(F.when(F.col("is_top") == 1, F.col("replies"))), F.lit(0))
                  .cast("int").alias("second_level")))


def lookup_name(name: str, row_id: str) -> Column:
    """``name`` for a lookup by name. Rows without one match nothing; each gets a key
    of its own that no name equals, so they do not all meet in one task."""
    return F.coalesce(F.col(name), F.concat(F.lit("\0"), F.col(row_id)))


def author_karma(listings: DataFrame, authors: DataFrame, karma_default=0) -> DataFrame:
    """Attach the author's comment karma (exact name match), ``karma_default``
    for null or unknown authors. ``authors.name`` is unique, so rows never multiply."""
    karma = authors.select(F.col("name").alias("_name"), F.col("comment_karma").alias("_karma"))
    joined = listings.join(karma, lookup_name("author", "id") == F.col("_name"), "left")
    value = F.col("_karma") if karma_default is None else F.coalesce(F.col("_karma"), F.lit(karma_default))
    return joined.withColumn("comment_karma", value.cast("int")).drop("_name", "_karma")


def with_thread_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    return attach_thread_counts(posts, thread_depth_counts(comments))


def attach_thread_counts(posts: DataFrame, counts: DataFrame) -> DataFrame:
    """Posts with their thread counts from ``counts``, as ``thread_depth_counts``
    gives them; 0 for posts without comments."""
    counts = counts.select(
        F.col("submission_id").alias("_sid"), F.col("first_level").alias("_l1"),
        F.col("second_level").alias("_l2"))
    joined = posts.join(counts, F.col("id") == F.col("_sid"), "left")
    return (joined
            .withColumn("first_level_comments_count", F.coalesce("_l1", F.lit(0)).cast("int"))
            .withColumn("second_level_comments_count", F.coalesce("_l2", F.lit(0)).cast("int"))
            .drop("_sid", "_l1", "_l2"))


def project_submission(listings: DataFrame) -> DataFrame:
    """Rename landed post attributes to the submission record's names."""
    return (listings
            .withColumn("post_time", F.col("created_utc").try_cast("bigint"))
            .withColumnRenamed("ups", "upvotes")
            .withColumnRenamed("downs", "downvotes"))


ENRICHED_COLUMNS = ["batch_id", "community", "hot_rank", "id", "title", "author", "post_time",
                    "upvotes", "downvotes", "num_comments", "score", "comment_karma",
                    "first_level_comments_count", "second_level_comments_count", "timestamp"]


def enrich(listings: DataFrame, authors: DataFrame, comments: DataFrame) -> DataFrame:
    """Listing rows (already de-duplicated or cut) joined to karma and thread counts."""
    rows = project_submission(listings)
    rows = author_karma(rows, authors)
    return with_thread_counts(rows, comments)


def enrich_submissions(listings: DataFrame, authors: DataFrame, comments: DataFrame) -> DataFrame:
    """Every distinct listing observation as a full submission record."""
    rows = enrich(distinct_listings(listings), authors, comments)
    return (rows.withColumnRenamed("poll_id", "batch_id")
            .withColumnRenamed("polled_at", "timestamp")
            .select(*ENRICHED_COLUMNS))


def community_rules(rules: DataFrame) -> DataFrame:
    """Each community's rule names ordered by rule rank, duplicates kept.

    Rules are few per community, so the list is built by one grouped
    aggregation (rows equal in community and rank are copies and kept once).
    """
    per = (rules.dropDuplicates(["community", "rule_rank"])
           .groupBy("community")
           .agg(F.array_sort(F.collect_list(F.struct("rule_rank", "short_name"))).alias("_r")))
    return per.select("community", F.col("_r.short_name").alias("rules"),
                      F.size("_r").cast("int").alias("n_rules"))


def community_profile(communities: DataFrame, rules: DataFrame) -> DataFrame:
    """The profile record of every community, with its ordered rule names
    (an empty list when it has none)."""
    r = community_rules(rules).select(F.col("community").alias("_c"), F.col("rules").alias("_rules"))
    joined = communities.join(r, F.col("display_name") == F.col("_c"), "left")
    return joined.select(
        F.col("display_name").alias("name"), "subscribers",
        F.col("active_user_count").alias("active_users"), "description", "created_utc", "url",
        F.col("over18").alias("nsfw"),
        F.coalesce(F.col("_rules"), F.array().cast("array<string>")).alias("rules"))
