"""Hand-made rows for ties, nulls, bad payloads and thread shapes.

All rows here are made up for the tests.
"""

from pyspark.sql import functions as F

from threadscope import schemas
from threadscope.functions.messages import decoded_submissions
from threadscope.operators import enrich, leaders, quality

SUB_COLS = "batch_id BIGINT, title STRING, author STRING, upvotes INT, downvotes INT, num_comments INT, score INT, comment_karma INT"


def test_leaders_ties_nulls_and_smallest_int(spark):
    rows = [
        (0, "Delta", "u1", 60, 0, 9, 60, 10),
        (0, "Alpha", "u1", 60, 0, 1, 58, 10),
        (0, "Gamma", "u2", 100, 0, 2, 40, 5),
        (0, "Beta", "u3", 1, 0, 50, 1, 900),
        (1, "Zeta", "u5", None, None, None, None, None),
        (1, "Eta", "u6", None, None, None, None, None),
        (1, None, None, None, None, None, None, None),
        (2, "Iota", None, 7, 1, None, -2147483648, 0),
        (2, "Kappa", "u7", 3, 2, 0, -5, 0),
    ]
    df = spark.createDataFrame(rows, SUB_COLS)
    got = {r["batch_id"]: tuple(r)[1:] for r in leaders.batch_summary(df).collect()}
    assert got == {
        0: ("u2", "Alpha", "Beta", "Delta", "u3"),
        1: ("u5", "Eta", "Eta", "Eta", "u5"),
        2: (None, "Kappa", "Kappa", "Kappa", "u7"),
    }
    maxes = {(r["batch_id"], r["author"]): r["max_upvotes"]
             for r in leaders.author_max_upvotes(df).collect()}
    assert maxes[(0, "u1")] == 60 and maxes[(2, None)] == 7 and maxes[(1, None)] is None


def test_single_leaders_agree_with_fused_summary(spark):
    df = spark.createDataFrame([(0, "A", "x", 1, 1, 1, 1, 1), (0, "B", "y", 2, 0, 3, 0, 5)], SUB_COLS)
    fused = leaders.batch_summary(df).first()
    assert leaders.most_upvoted_author(df).first()["most_upvoted_author"] == fused["most_upvoted_author"] == "y"
    assert leaders.higher_downvotes_title(df).first()["higher_downvotes_title"] == "A"
    assert leaders.most_num_comments_title(df).first()["most_num_comments_title"] == "B"
    assert leaders.highest_score_title(df).first()["highest_score_title"] == "A"
    assert leaders.highest_comment_karma_author(df).first()["highest_comment_karma_author"] == "y"


def test_decode_keeps_every_message(spark):
    payloads = [
        '{"id":"a","post_time":1700000000.0,"score":3}',
        '{"id":"a","post_time":1700000000,"extra":1}',
        '{"id":"a","upvotes":3000000000}',
        '{"id":5,"upvotes":"7"}',
        '{"ID":"a"}',
        '{"id":"a","score":1',
        '[{"id":"a"}]',
        "oops", "{}", "", None,
        '{"id":"\\u00e9t\\u00e9","post_time":-1.9}',
    ]
    rows = [(i, None if p is None else bytearray(p.encode())) for i, p in enumerate(payloads)]
    env = (spark.createDataFrame(rows, "offset BIGINT, value BINARY")
           .withColumn("partition", F.lit(0)).withColumn("timestamp", F.current_timestamp()))
    out = {r["offset"]: r for r in decoded_submissions(env).collect()}
    assert len(out) == len(payloads)
    assert (out[0]["id"], out[0]["post_time"], out[0]["score"]) == ("a", 1700000000, 3)
    assert (out[1]["id"], out[1]["post_time"]) == ("a", 1700000000)
    assert out[2]["id"] == "a" and out[2]["upvotes"] is None
    assert out[3]["id"] == "5" and out[3]["upvotes"] is None
    for i in range(4, 11):
        assert all(out[i][f] is None for f in schemas.SUBMISSION_FIELDS), i
    assert out[11]["id"] == "été" and out[11]["post_time"] == -1


def test_thread_counts_and_enrichment(spark):
    comments = spark.createDataFrame([
        ("c1", "p1", None), ("c2", "p1", None), ("c3", "p1", "c1"), ("c4", "p1", "c1"),
        ("c5", "p1", "c1"), ("c6", "p1", "c3"), ("c7", "p2", None), ("c8", "p2", "gone"),
        ("c4", "p1", "c1"),  # landing copy
        ("c9", "p3x", "c7"),  # reply to another post's comment
    ], "comment_id STRING, submission_id STRING, parent_id STRING")
    counts = {r["submission_id"]: (r["first_level"], r["second_level"])
              for r in enrich.thread_depth_counts(comments).collect()}
    assert counts["p1"] == (2, 3) and counts["p2"] == (1, 0) and counts["p3x"] == (0, 0)

    listings = spark.createDataFrame([
        (1, "C", 1, "p1", "u1", 10.9), (1, "C", 2, "p3", "nobody", None), (1, "C", 3, "p2", None, 5.0),
        (2, "C", 1, "p1", "u1", 10.9),
    ], "poll_id BIGINT, community STRING, hot_rank INT, id STRING, author STRING, created_utc DOUBLE")
    listings = (listings.withColumn("polled_at", F.current_timestamp()).withColumn("title", F.lit("t"))
                .withColumn("ups", F.lit(1)).withColumn("downs", F.lit(0))
                .withColumn("num_comments", F.lit(0)).withColumn("score", F.lit(1)))
    authors = spark.createDataFrame([("u1", -4, 0, 0.0)], schemas.AUTHORS)
    rows = {(r["batch_id"], r["id"]): r for r in enrich.enrich_submissions(listings, authors, comments).collect()}
    assert len(rows) == 4
    assert rows[(1, "p1")]["comment_karma"] == -4 and rows[(1, "p1")]["post_time"] == 10
    assert rows[(1, "p3")]["comment_karma"] == 0 and rows[(1, "p3")]["post_time"] is None
    assert rows[(1, "p2")]["comment_karma"] == 0
    assert (rows[(1, "p3")]["first_level_comments_count"], rows[(1, "p3")]["second_level_comments_count"]) == (0, 0)
    assert (rows[(2, "p1")]["first_level_comments_count"], rows[(2, "p1")]["second_level_comments_count"]) == (2, 3)


def test_top_n_filter_rules_profile_and_sink_contract(spark):
    rows = [(1, "A", r, f"a{r:02d}", 100 - r) for r in range(1, 13)] + [(1, "B", r, f"b{r}", r) for r in range(1, 4)]
    lst = spark.createDataFrame(rows, "poll_id BIGINT, community STRING, hot_rank INT, id STRING, score INT")
    top = enrich.hot_top_n(lst.unionByName(lst), 10)
    assert sorted((r["community"], r["hot_rank"]) for r in top.collect()) == \
        sorted([("A", r) for r in range(1, 11)] + [("B", r) for r in range(1, 4)])
    assert enrich.filter_communities(lst, []).count() == 0

    rules = spark.createDataFrame([("X", 2, "A", None, "all"), ("X", 1, "B", None, "all"), ("X", 3, "A", None, "all")],
                                  schemas.RULES)
    r = enrich.community_rules(rules).first()
    assert r["rules"] == ["B", "A", "A"] and r["n_rules"] == 3
    comms = spark.createDataFrame([("X", 1, None, None, 1.0, "/c/X/", False), ("Y", 2, 3, "d", 2.0, "/c/Y/", True)],
                                  schemas.COMMUNITIES)
    prof = {p["name"]: p["rules"] for p in enrich.community_profile(comms, rules).collect()}
    assert prof == {"X": ["B", "A", "A"], "Y": []}

    titles = ["x" * 255, "é" * 255, None, "x" * 256]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "offset BIGINT, title STRING") \
        .withColumn("id", F.lit("i")).withColumn("author", F.lit("a"))
    checked = {r["offset"]: (r["accepted"], r["reason"]) for r in quality.check_sink_contract(df).collect()}
    assert checked == {0: (True, None), 1: (True, None), 2: (True, None), 3: (False, "title")}


def test_post_time_exact_at_bigint_edges(spark):
    payloads = ['{"post_time": 9223372036854775807}', '{"post_time": 9223372036854775808}',
                '{"post_time": 9007199254740993}', '{"post_time": -9223372036854775808}',
                '{"post_time": 1e300}', '{"post_time": "17"}', '{"post_time": 12.9}', '{"post_time": -12.9}']
    rows = [(i, bytearray(p.encode())) for i, p in enumerate(payloads)]
    env = (spark.createDataFrame(rows, "offset BIGINT, value BINARY")
           .withColumn("partition", F.lit(0)).withColumn("timestamp", F.current_timestamp()))
    got = {r["offset"]: r["post_time"] for r in decoded_submissions(env).collect()}
    assert got == {0: 9223372036854775807, 1: None, 2: 9007199254740993, 3: -9223372036854775808,
                   4: None, 5: None, 6: 12, 7: -12}


def test_read_from_offsets_starting_positions(spark):
    from threadscope.operators.messages import read_from_offsets
    # made-up envelopes: two partitions, a landing copy and another topic
    env = spark.createDataFrame(
        [(schemas.SUBMISSION_TOPIC, p, o, None, None) for p in (0, 1) for o in range(5)]
        + [(schemas.SUBMISSION_TOPIC, 0, 3, None, None), (schemas.PROFILE_TOPIC, 0, 9, None, None)],
        schemas.MESSAGES)
    keys = lambda df: sorted((r["partition"], r["offset"]) for r in df.collect())
    assert keys(read_from_offsets(env)) == [(p, o) for p in (0, 1) for o in range(5)]
    assert keys(read_from_offsets(env, starting={0: 3})) == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]
    assert keys(read_from_offsets(env, starting={0: 3, 1: 5})) == [(0, 3), (0, 4)]
    assert read_from_offsets(env, starting="latest").count() == 0


def test_validate_landing_counts_every_check(spark):
    import datetime as dt
    from threadscope.operators.quality import validate_landing
    ts = dt.datetime(2026, 3, 1)
    # made-up landed rows that break each check at least once
    row = lambda poll, comm, rank, author, title: (poll, ts, comm, rank, f"p{poll}{rank}", title, author,
                                                   1.0, 1, 0, 1, 1)
    listings = spark.createDataFrame([
        row(1, "A", 1, "u1", "t"), row(1, "A", 1, "u1", "t"), row(1, "A", 1, "u1", "t"),
        row(1, "Nowhere", 2, "u1", "t"), row(1, "A", 3, None, "t"), row(1, "A", 4, "ghost", "x" * 256),
    ], schemas.LISTINGS)
    authors = spark.createDataFrame([("u1", 5, 0, 0.0)], schemas.AUTHORS)
    comments = spark.createDataFrame([
        ("c1", "p1", None), ("c1", "p1", None), ("c2", "p1", "c1"), ("c3", "p2", "c1"), ("c4", "p1", "gone"),
    ], schemas.COMMENTS)
    communities = spark.createDataFrame([("A", 1, None, None, 1.0, "/c/A/", False),
                                         ("B", 1, None, None, 1.0, "/c/B/", False)], schemas.COMMUNITIES)
    rules = spark.createDataFrame([("A", 1, "r", None, "all"), ("Gone", 1, "r", None, "all")], schemas.RULES)
    got = {(r["table_name"], r["check_name"]): r["violations"]
           for r in validate_landing(listings, authors, comments, communities, rules).collect()}
    assert got == {
        ("listings", "duplicate_row"): 2, ("listings", "unknown_community"): 1, ("listings", "null_author"): 1,
        ("listings", "unknown_author"): 1, ("listings", "long_title"): 1,
        ("comments", "duplicate_row"): 1, ("comments", "missing_parent"): 1, ("comments", "cross_post_parent"): 1,
        ("rules", "unknown_community"): 1, ("communities", "no_rules"): 1,
    }
