"""Author- and title-centred analytics over listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.leaders import leader_columns
from ..functions.text import normalize_title, title_words
from ..functions.timeutil import utc_day
from .enrich import distinct_listings, enrich_submissions, hot_top_n, thread_depth_counts
from .listings import FIRST_ROW
from .sketches import lower_quantiles


def author_leaderboard(listings: DataFrame, authors: DataFrame, n: int = 10, top: int = 10) -> DataFrame:
    """Per community, the ``top`` authors with most distinct posts reaching its top ``n``."""
    rows = hot_top_n(listings, n, "author").where(F.col("author").isNotNull())
    counts = rows.groupBy("community", "author").agg(F.count_distinct("id").alias("top_posts"))
    w = Window.partitionBy("community").orderBy(F.desc("top_posts"), "author")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    karma = authors.select(F.col("name").alias("_name"), F.col("comment_karma"))
    return (ranked.join(karma, F.col("author") == F.col("_name"), "left")
            .select("community", F.col("rank").cast("int"), "author", "top_posts", "comment_karma"))


def author_streaks(listings: DataFrame, n: int = 10) -> DataFrame:
    """Each author's longest run of consecutive UTC days with a post in some top ``n``."""
    days = (hot_top_n(listings, n, "author", "polled_at").where(F.col("author").isNotNull())
            .select("author", utc_day(F.col("polled_at")).alias("day")).distinct())
    w = Window.partitionBy("author").orderBy("day")
    islands = days.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(w)))
    runs = islands.groupBy("author", "_grp").agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start"))
    return (runs.groupBy("author")
            .agg(F.sum("_len").cast("int").alias("active_days"),
                 F.min_by(F.struct((-F.col("_len")).alias("l"), F.col("_start").alias("s")),
                          F.struct(-F.col("_len"), F.col("_start"))).alias("_best"))
            .select("author", "active_days", (-F.col("_best.l")).cast("int").alias("longest_streak"),
                    F.col("_best.s").alias("streak_start")))


def community_overlap(listings: DataFrame) -> DataFrame:
    """Pairs of communities sharing listed authors, with Jaccard similarity.

    Authors are grouped by their set of communities first (a partially
    aggregated shuffle), so community pairs are formed once per distinct
    community set, weighted by how many authors share it, never per author.
    """
    pairs_src = listings.where(F.col("author").isNotNull()).select("author", "community").distinct()
    sizes = pairs_src.groupBy("community").agg(F.count(F.lit(1)).alias("_size"))
    sets = (pairs_src.groupBy("author").agg(F.array_sort(F.collect_set("community")).alias("_set"))
            .where(F.size("_set") >= 2)
            .groupBy("_set").agg(F.count(F.lit(1)).alias("_w")))
    a = sets.select("_set", "_w", F.posexplode("_set").alias("_i", "community_a"))
    pairs = (a.select("_w", "community_a", F.explode(F.slice("_set", F.col("_i") + 2, 1 << 30)).alias("community_b"))
             .groupBy("community_a", "community_b").agg(F.sum("_w").alias("shared")))
    sa = sizes.select(F.col("community").alias("community_a"), F.col("_size").alias("_sa"))
    sb = sizes.select(F.col("community").alias("community_b"), F.col("_size").alias("_sb"))
    return (pairs.join(sa, "community_a").join(sb, "community_b")
            .select("community_a", "community_b", F.col("shared").cast("bigint"),
                    (F.col("shared") / (F.col("_sa") + F.col("_sb") - F.col("shared"))).alias("jaccard")))


def cross_community_authors(listings: DataFrame) -> DataFrame:
    """Authors listed in two or more communities."""
    obs = distinct_listings(listings, "author", "id").where(F.col("author").isNotNull())
    return (obs.groupBy("author")
            .agg(F.count_distinct("community").alias("communities"),
                 F.count_distinct("id").alias("posts"),
                 F.count(F.lit(1)).alias("observations"))
            .where(F.col("communities") >= 2))


def author_karma_by_community(listings: DataFrame, authors: DataFrame) -> DataFrame:
    """Per community, the spread of comment karma over its distinct listed authors."""
    members = listings.where(F.col("author").isNotNull()).select("community", "author").distinct()
    karma = authors.select(F.col("name").alias("_name"), F.col("comment_karma").alias("karma"))
    known = members.join(karma, F.col("author") == F.col("_name"), "left")
    counts = (known.groupBy("community")
              .agg(F.count("_name").alias("authors_known"),
                   F.count(F.when(F.col("_name").isNull(), 1)).alias("unknown_authors"),
                   F.max("karma").alias("max_karma")))
    q = lower_quantiles(known.where(F.col("_name").isNotNull()), ["community"], "karma",
                        {"median_karma": 0.5, "p90_karma": 0.9})
    return (counts.join(q, "community", "left")
            .select("community", "authors_known", "unknown_authors", F.col("median_karma").cast("int"),
                    F.col("p90_karma").cast("int"), F.col("max_karma").cast("int")))


def duplicate_titles(listings: DataFrame) -> DataFrame:
    """Normalised titles carried by two or more distinct posts."""
    t = listings.select(normalize_title(F.col("title")).alias("title_norm"), "id", "community")
    return (t.groupBy("title_norm")
            .agg(F.count_distinct("id").alias("posts"), F.count_distinct("community").alias("communities"),
                 F.min("id").alias("first_id"))
            .where(F.col("posts") >= 2))


def first_rows(listings: DataFrame) -> DataFrame:
    """Each post's earliest row (by polled_at, poll_id, hot_rank, community)."""
    key = F.struct(*FIRST_ROW)
    return (listings.groupBy("id")
            .agg(F.min_by(F.struct("polled_at", "title", "community"), key).alias("_f"))
            .select("id", F.col("_f.polled_at").alias("polled_at"), F.col("_f.title").alias("title"),
                    F.col("_f.community").alias("community")))


def trending_title_terms(listings: DataFrame, top: int = 20, min_chars: int = 3) -> DataFrame:
    """Per UTC day, the ``top`` words in titles of posts first seen that day."""
    firsts = first_rows(listings)
    words = firsts.select(utc_day(F.col("polled_at")).alias("day"), "id",
                          F.explode(title_words(F.col("title"), min_chars)).alias("word"))
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("day").orderBy(F.desc("posts"), "word")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int"), "word", "posts"))


def community_thread_stats(listings: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community: its posts, posts with comments, first- and second-level
    comment totals and their ratio."""
    posts = listings.select("community", "id").distinct()
    counts = thread_depth_counts(comments).select(F.col("submission_id").alias("_sid"), "first_level", "second_level")
    joined = posts.join(counts, F.col("id") == F.col("_sid"), "left")
    l1 = F.coalesce("first_level", F.lit(0))
    l2 = F.coalesce("second_level", F.lit(0))
    agg = (joined.groupBy("community")
           .agg(F.count(F.lit(1)).alias("posts"),
                F.count(F.when(l1 > 0, 1)).alias("posts_with_comments"),
                F.sum(l1).cast("bigint").alias("first_level_total"),
                F.sum(l2).cast("bigint").alias("second_level_total")))
    return agg.withColumn("reply_ratio", F.when(F.col("first_level_total") != 0,
                                                F.col("second_level_total") / F.col("first_level_total")))


def daily_leaders(listings: DataFrame, authors: DataFrame, comments: DataFrame) -> DataFrame:
    """The five batch leaders per community and UTC day over enriched observations."""
    rows = enrich_submissions(listings, authors, comments)
    return (rows.groupBy("community", utc_day(F.col("timestamp")).alias("day"))
            .agg(*leader_columns()))
