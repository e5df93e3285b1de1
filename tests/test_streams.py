"""Streaming jobs and stored-table merges.

Envelope files and listing rows built here are made up for the tests.
"""

import datetime as dt
import json
import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from threadscope import schemas
from threadscope.functions.messages import decoded_profiles, decoded_submissions
from threadscope.operators.leaders import batch_summary
from threadscope.operators.messages import decode_messages
from threadscope.plans import log_jobs, publish_jobs, state_jobs
from threadscope.sources.sinks import has_data, overwrite_batch, read_batches, read_summary, write_summary
from threadscope.streaming import jobs, store
from threadscope.streaming.sources import decoded_submission_stream, from_starts, settle_starts, topic_stream

from .conftest import assert_same_rows, data_dir

SF = "sf0.01"
FINITE = {"availableNow": True}
KEY = ["partition", "offset"]


def _decoded(spark):
    return log_jobs.decode_messages(spark, data_dir(SF))


def _rows(df, cols):
    key = lambda t: tuple((v is None, str(v)) for v in t)
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=key)


def test_store_console_fanout_equal_decoded(spark):
    cols = ["partition", "offset", *schemas.SUBMISSION_FIELDS, "timestamp"]
    expect = _rows(_decoded(spark), cols)
    raw = jobs.store_raw_submissions(spark, data_dir(SF))
    assert _rows(raw, cols) == expect
    assert raw.select(*KEY).distinct().count() == raw.count()
    fan = jobs.stream_fan_out(spark, data_dir(SF))
    for sink in ("raw", "console"):
        assert _rows(fan.where(F.col("sink") == sink), cols) == expect


def test_stream_dedup_and_karma(spark):
    m = spark.read.schema(schemas.MESSAGES).parquet(f"{data_dir(SF)}/messages.parquet")
    clean = jobs.stream_dedup_messages(spark, data_dir(SF))
    assert clean.count() == m.dropDuplicates(["topic", "partition", "offset"]).count()
    assert clean.select("topic", *KEY).distinct().count() == clean.count()

    authors = (spark.read.schema(schemas.AUTHORS).parquet(f"{data_dir(SF)}/authors.parquet")
               .select("name", F.col("comment_karma").alias("current_karma")))
    batch = (_decoded(spark).join(authors, F.col("author") == F.col("name"))
             .select(*KEY, "author", F.col("comment_karma").alias("sent_karma"), "current_karma"))
    cols = [*KEY, "author", "sent_karma", "current_karma"]
    got = jobs.stream_karma_refresh(spark, data_dir(SF))
    assert _rows(got, cols) == _rows(batch, cols)
    assert all(r["karma_change"] == (None if r["sent_karma"] is None else r["current_karma"] - r["sent_karma"])
               for r in got.collect())


def test_window_counts_and_hourly_sketch(spark):
    d = _decoded(spark).toPandas()
    d["w"] = d.timestamp.dt.floor("10min")
    exp = d.groupby("w").agg(records=("offset", "size"), posts=("id", "nunique"), authors=("author", "nunique"))
    got = jobs.stream_window_counts(spark, data_dir(SF)).toPandas()
    got["w"] = got.window_start
    got = got.set_index("w")
    assert len(got) == len(exp)
    for w, r in exp.iterrows():
        g = got.loc[w]
        assert (g.records, g.posts, g.authors) == (r.records, r.posts, r.authors)
        assert g.window_end - g.window_start == dt.timedelta(minutes=10)

    d["h"] = d.timestamp.dt.floor("1h")
    exact = d.groupby("h").id.nunique()
    approx = jobs.approx_distinct_posts_stream(spark, data_dir(SF)).toPandas().set_index("window_start")
    assert len(approx) == len(exact)
    for h, e in exact.items():
        assert abs(approx.loc[h].approx_posts - e) <= 0.05 * e + 1


def test_published_values_parse_back(spark):
    subs = publish_jobs.publish_submissions(spark, data_dir(SF))
    back = decoded_submissions(subs.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
                               .withColumn("timestamp", F.current_timestamp()), keep=("poll_id", "hot_rank", "community"))
    fields = ["poll_id", "community", "hot_rank", *schemas.SUBMISSION_FIELDS]
    assert _rows(back, fields) == _rows(subs, fields)
    assert subs.groupBy("poll_id", "community").count().agg(F.max("count")).first()[0] <= 10
    assert set(r["community"] for r in subs.select("community").distinct().collect()) <= {"TerraceTalk", "OffsideWire"}

    profs = publish_jobs.publish_profiles(spark, data_dir(SF))
    pback = decoded_profiles(profs.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
                             .withColumn("timestamp", F.current_timestamp()), keep=())
    assert _rows(pback, schemas.PROFILE_FIELDS[:7]) == _rows(profs, schemas.PROFILE_FIELDS[:7])
    assert sorted(map(tuple, [r["rules"] for r in pback.collect()])) == \
        sorted(map(tuple, [r["rules"] for r in profs.collect()]))


def test_snapshot_stream_matches_publishing(spark):
    snap = jobs_snapshot = publish_jobs.poll_snapshot_stream(spark, data_dir(SF))
    subs = publish_jobs.publish_submissions(spark, data_dir(SF))
    s = snap.where(F.col("topic") == schemas.SUBMISSION_TOPIC)
    assert _rows(s, ["poll_id", "community", "id"]) == _rows(subs, ["poll_id", "community", "id"])
    p = jobs_snapshot.where(F.col("topic") == schemas.PROFILE_TOPIC)
    expect = subs.select("poll_id", "community").distinct()
    assert _rows(p, ["poll_id", "community"]) == _rows(expect, ["poll_id", "community"])


# --- the storing stream over made-up envelope files ------------------------------

BATCHES = [
    [("Delta", "u1", 60, 0, 9, 60, 10), ("Alpha", "u1", 60, 0, 1, 58, 10),
     ("Gamma", "u2", 100, 0, 2, 40, 5), ("Beta", "u3", 1, 0, 50, 1, 900)],
    [("Zeta", "u5", None, None, None, None, None), ("Eta", "u6", None, None, None, None, None), None],
    [("Iota", None, 7, 1, None, -2147483648, 0), ("Kappa", "u7", 3, 2, 0, -5, 0)],
]
EXPECTED = {
    0: ("u2", "Alpha", "Beta", "Delta", "u3"),
    1: ("u5", "Eta", "Eta", "Eta", "u5"),
    2: (None, "Kappa", "Kappa", "Kappa", "u7"),
}


def _land(spark, folder, batches, first=0, offset=0):
    """Write one envelope file per batch, in order (made-up payloads)."""
    for i, rows in enumerate(batches, start=first):
        env = []
        for r in rows:
            if r is None:
                payload = "{}"
            else:
                t, a, up, down, nc, sc, k = r
                payload = json.dumps({"id": t.lower(), "title": t, "author": a, "upvotes": up, "downvotes": down,
                                      "num_comments": nc, "score": sc, "comment_karma": k})
            env.append((schemas.SUBMISSION_TOPIC, 0, offset, dt.datetime(2026, 3, 1, 0, 0, i), bytearray(payload.encode())))
            offset += 1
        df = spark.createDataFrame(env, schemas.MESSAGES) if env else spark.createDataFrame([], schemas.MESSAGES)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        for f in os.listdir(f"{folder}/part{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{folder}/part{i}/{f}", f"{folder}/batch{i:03d}.parquet")
                t = 1_700_000_000 + i * 10
                os.utime(f"{folder}/batch{i:03d}.parquet", (t, t))


def _start(spark, ws, ckpt="ck", **kw):
    rec = decoded_submission_stream(topic_stream(spark, f"{ws}/in", max_files_per_trigger=1))
    return store.start_store(rec, f"{ws}/raw", f"{ws}/{ckpt}", f"{ws}/summary", trigger=FINITE, **kw)


def _summaries(spark, ws):
    return {r["batch_id"]: tuple(r)[1:] for r in store.read_summaries(spark, f"{ws}/summary").collect()}


def test_storing_stream_runs_restarts_and_refuses(spark, workdir):
    ws = workdir
    _land(spark, f"{ws}/in", BATCHES[:2])
    _start(spark, ws).awaitTermination()
    assert store.read_raw(spark, f"{ws}/raw").count() == 7
    _land(spark, f"{ws}/in", [[], BATCHES[2]], first=2, offset=7)  # an empty file, then batch 2
    _start(spark, ws).awaitTermination()
    raw = store.read_raw(spark, f"{ws}/raw")
    assert raw.count() == 9
    # The empty file writes nothing, so stored ids skip it.
    assert _summaries(spark, ws) == {0: EXPECTED[0], 1: EXPECTED[1], 3: EXPECTED[2]}
    with pytest.raises(RuntimeError):
        _start(spark, ws, ckpt="fresh")
    assert store.read_raw(spark, f"{ws}/raw").count() == 9


def test_crash_between_writes_is_replayed_once(spark, workdir):
    ws = workdir
    _land(spark, f"{ws}/in", BATCHES)

    def crash(batch_id):
        if batch_id == 1:
            raise RuntimeError("stop between writes (made up for the test)")

    with pytest.raises(Exception):
        _start(spark, ws, between_writes=crash).awaitTermination()
    _start(spark, ws).awaitTermination()
    raw = store.read_raw(spark, f"{ws}/raw")
    assert raw.count() == 9 and raw.select("offset").distinct().count() == 9
    assert _summaries(spark, ws) == EXPECTED


def test_quarantine_keeps_the_stream_going(spark, workdir):
    ws = workdir
    _land(spark, f"{ws}/in", BATCHES)

    def fail(batch_id):
        if batch_id == 1:
            raise RuntimeError("summary failure (made up for the test)")

    _start(spark, ws, between_writes=fail, on_error="quarantine",
           quarantine_path=f"{ws}/quarantine").awaitTermination()
    assert set(_summaries(spark, ws)) == {0, 2}
    assert store.read_quarantined(spark, f"{ws}/quarantine", f"{ws}/raw").count() == 3
    assert store.read_raw(spark, f"{ws}/raw").count() == 6
    # As after a crash: the batch was taken up again, and stored.
    overwrite_batch(store.read_raw(spark, f"{ws}/quarantine").drop("batch_id"), f"{ws}/raw", 1)
    assert store.read_quarantined(spark, f"{ws}/quarantine", f"{ws}/raw").isEmpty()


def test_batch_summary_equals_stream_summary(spark, workdir):
    _land(spark, f"{workdir}/in", BATCHES)
    _start(spark, workdir).awaitTermination()
    raw = store.read_raw(spark, f"{workdir}/raw")
    again = {r["batch_id"]: tuple(r)[1:] for r in batch_summary(raw).collect()}
    assert again == EXPECTED


# --- merges ------------------------------------------------------------------------

def test_write_summary_first_write_wins(spark, workdir):
    path = f"{workdir}/summary"
    first = spark.createDataFrame([(1, "a", "t", "t", "t", "a")], schemas.SUMMARY)
    second = spark.createDataFrame([(1, "b", "x", "x", "x", "b"), (2, "c", "y", "y", "y", "c")], schemas.SUMMARY)
    write_summary(first, path)
    write_summary(second, path)
    write_summary(second, path)
    got = {r["batch_id"]: r["most_upvoted_author"] for r in read_summary(spark, path).collect()}
    assert got == {1: "a", 2: "c"}


def test_write_summary_keeps_stored_rows_and_their_type(spark):
    merged = state_jobs.write_summary(spark, data_dir(SF))
    stored = spark.read.parquet(f"{data_dir(SF)}/stored_results.parquet")
    assert dict(merged.dtypes)["batch_id"] == "double"
    assert stored.exceptAll(merged.select(*stored.columns)).isEmpty()
    assert merged.groupBy("batch_id").count().where("count > 1").isEmpty()
    assert merged.count() > stored.count()


def test_files_of_an_interrupted_write_are_no_data(spark, workdir):
    spark.range(3).write.parquet(f"{workdir}/t/_temporary/0")
    assert not has_data(spark, f"{workdir}/t")
    spark.range(3).write.parquet(f"{workdir}/t/batch_id=0")
    assert has_data(spark, f"{workdir}/t")


def test_profile_history_with_equal_times_and_late_records(spark, workdir):
    # made-up profile records: two share a time, and one arrives late inside a run
    t = dt.datetime(2026, 3, 1)
    records = [("A", t, 0, 1, "x"), ("A", t, 0, 2, "y"), ("A", t + dt.timedelta(hours=1), 0, 3, "z"),
               ("A", t + dt.timedelta(hours=3), 0, 4, "z"), ("A", t + dt.timedelta(hours=2), 0, 5, "late")]
    df = spark.createDataFrame([(*r, 1.0, "/c/A/", False, ["r"]) for r in records],
                               "name string, timestamp timestamp, partition int, offset bigint, description string, "
                               "created_utc double, url string, nsfw boolean, rules array<string>")
    for part in (df.where("offset < 5"), df.where("offset < 5"), df):
        got = state_jobs.merge_profile_history(spark, f"{workdir}/h", part)
    assert [r.description for r in got.orderBy("version").collect()] == ["x", "y", "z", "late", "z"]


def test_window_updates_track_totals(spark, workdir):
    _land(spark, f"{workdir}/in", BATCHES)
    rec = decoded_submission_stream(topic_stream(spark, f"{workdir}/in", max_files_per_trigger=1), dedupe=False)
    jobs.start_window_counts(rec, f"{workdir}/inc", f"{workdir}/ck", minutes=10, trigger=FINITE,
                             updates_path=f"{workdir}/upd").awaitTermination()
    totals = {r["window_start"]: (r["records"], r["posts"], r["authors"])
              for r in jobs.window_totals(spark, f"{workdir}/inc").collect()}
    assert sum(t[0] for t in totals.values()) == 9
    upd = read_batches(spark, f"{workdir}/upd",
                       "window_start TIMESTAMP, window_end TIMESTAMP, records BIGINT, posts BIGINT, "
                       "authors BIGINT, batch_id BIGINT")
    assert upd.select("batch_id").distinct().count() == 3
    latest = {r["window_start"]: tuple(r["v"]) for r in
              upd.groupBy("window_start").agg(F.max_by(F.struct("records", "posts", "authors"), "batch_id").alias("v"))
              .collect()}
    assert latest == totals


def test_profile_history_merges_in_time_order(spark, workdir):
    from threadscope.operators import messages as mops
    profiles = mops.decode_profiles(spark.read.schema(schemas.MESSAGES).parquet(f"{data_dir(SF)}/messages.parquet"))
    whole = mops.profile_versions(spark.read.schema(schemas.MESSAGES).parquet(f"{data_dir(SF)}/messages.parquet"))
    cut = profiles.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    early = profiles.where(F.unix_micros("timestamp") <= cut)
    late = profiles.where(F.unix_micros("timestamp") > cut)
    state_jobs.merge_profile_history(spark, f"{workdir}/h", early)
    state_jobs.merge_profile_history(spark, f"{workdir}/h", late)
    merged = state_jobs.merge_profile_history(spark, f"{workdir}/h", late)
    cols = ["name", "version", "valid_from", "valid_to", "description", "created_utc", "url", "nsfw"]
    assert _rows(merged, cols) == _rows(whole, cols)


def test_profile_history_closes_versions_on_change(spark, workdir):
    from threadscope.operators import messages as mops
    t = lambda m: dt.datetime(2026, 3, 1, 0, m)
    # made-up decoded profile records
    recs = [("A", t(1), 0, 1, "x"), ("A", t(2), 0, 2, "x"), ("A", t(3), 0, 3, "y"), ("A", t(4), 0, 4, "y"),
            ("A", t(5), 0, 5, "x"), ("B", t(1), 0, 6, "z"), (None, t(2), 0, 7, "w")]
    rows = [(p, o, ts, n, 10, None, d, 1.0, "/c/", False, ["r"]) for n, ts, p, o, d in recs]
    df = spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, name STRING, "
                                     "subscribers BIGINT, active_users BIGINT, description STRING, "
                                     "created_utc DOUBLE, url STRING, nsfw BOOLEAN, rules ARRAY<STRING>")
    state_jobs.merge_profile_history(spark, f"{workdir}/h", df.where(F.col("timestamp") < t(3)))
    state_jobs.merge_profile_history(spark, f"{workdir}/h", df.where(F.col("timestamp") >= t(3)))
    got = state_jobs.merge_profile_history(spark, f"{workdir}/h", df)
    expect = [("A", 1, t(1), t(3), "x"), ("A", 2, t(3), t(5), "y"), ("A", 3, t(5), None, "x"),
              ("B", 1, t(1), None, "z")]
    assert _rows(got, ["name", "version", "valid_from", "valid_to", "description"]) == expect
    whole = mops.number_versions(mops.profile_runs(df))
    assert _rows(whole, ["name", "version", "valid_from", "valid_to", "description"]) == expect


def test_console_sink_prints_the_rows_it_returns(spark, workdir):
    # Executors print to the console of their own process, so the job runs in a new one.
    done = subprocess.run(
        [sys.executable, "-m", "threadscope", "console_sink", data_dir("sf0.001"), f"{workdir}/out",
         "--master", "local[4]", "--checkpoint-dir", f"{workdir}/ck"],
        cwd=Path(__file__).parents[1], stdout=subprocess.PIPE, stderr=subprocess.STDOUT, text=True, timeout=300, check=True)
    printed = [json.loads(line) for line in done.stdout.splitlines() if line.startswith('{"id":')]
    expect = log_jobs.decode_messages(spark, data_dir("sf0.001"))
    cols = [*schemas.SUBMISSION_FIELDS, "timestamp"]
    assert _rows(spark.read.parquet(f"{workdir}/out"), cols) == _rows(expect, cols)
    order = lambda rows: sorted(map(str, rows))
    assert order([r[c] for c in schemas.SUBMISSION_FIELDS] for r in printed) == \
        order(list(r) for r in expect.select(*schemas.SUBMISSION_FIELDS).collect())


def test_latest_start_is_settled_once(spark, workdir):
    # made-up log of three partitions; a fourth appears after the first start
    def records(partitions, offsets):
        return spark.createDataFrame([(schemas.SUBMISSION_TOPIC, p, o, dt.datetime(2026, 3, 1), bytearray(b"{}"))
                                      for p in partitions for o in offsets], schemas.MESSAGES)

    starting = {0: "latest", 1: "earliest", 2: 3, 3: "latest"}
    records(range(3), range(5)).write.parquet(f"{workdir}/log")
    for _ in range(2):
        log = spark.read.parquet(f"{workdir}/log")
        starts = settle_starts(log, f"{workdir}/starts", starting)
        got = {p: sorted(r.offset for r in from_starts(log, starts).where(F.col("partition") == p).collect())
               for p in range(4)}
        records(range(4), range(5, 8)).write.mode("append").parquet(f"{workdir}/log")
    assert got == {0: [5, 6, 7], 1: list(range(8)), 2: [3, 4, 5, 6, 7], 3: [5, 6, 7]}
    assert {tuple(r) for r in settle_starts(log, f"{workdir}/all", "latest").collect()} == {(p, 8) for p in range(4)}
    assert settle_starts(log, f"{workdir}/none", "earliest").isEmpty()


REPAIRS = [  # made-up payloads: how they decode after mending, and the outcome
    (b'[{"id": "a", "upvotes": 3}]', ("a", None, 3), "repaired"),
    (b'{"ID": "b", "Id": "c", "id": null, "upvotes": "12"}', (None, None, 12), "repaired"),
    (b'{"ID": "b", "Id": "c", "upvotes": 1}', ("b", None, 1), "repaired"),
    (b'{"id": "d", "title": "12", "upvotes": "99999999999"}', ("d", "12", None), None),
    (b'{"id": "e", "upvotes": " 7"}', ("e", None, None), None),
    (b'{"id": "f", "title": 1.50, "upvotes": "5"}', ("f", "1.50", 5), "repaired"),
    (b'[{"id": "g"}, {"id": "h"}]', (None, None, None), "quarantined"),
    (b'{"id": "cut', (None, None, None), "quarantined"),
    (None, (None, None, None), "quarantined"),
]


def test_repair_recovers_known_faults_only(spark, workdir):
    log = spark.createDataFrame([(schemas.SUBMISSION_TOPIC, 0, i, dt.datetime(2026, 3, 1 + i % 2), p and bytearray(p))
                                 for i, (p, _, _) in enumerate(REPAIRS)], schemas.MESSAGES)
    decode_messages(log).withColumn("day", F.to_date("timestamp")).write.partitionBy("day").parquet(f"{workdir}/raw")
    for _ in range(2):
        found = state_jobs.repair_stored(spark, log, f"{workdir}/raw", f"{workdir}/quarantine")
        raw = {r.offset: (r.id, r.title, r.upvotes) for r in spark.read.parquet(f"{workdir}/raw").collect()}
        assert raw == {i: fields for i, (_, fields, _) in enumerate(REPAIRS)}
        assert {r.offset: r.status for r in found.collect()} == {i: s for i, (_, _, s) in enumerate(REPAIRS) if s}
        kept = {r.offset: r.value and bytes(r.value) for r in spark.read.parquet(f"{workdir}/quarantine").collect()}
        assert kept == {i: p for i, (p, _, s) in enumerate(REPAIRS) if s == "quarantined"}


def _made_up_poll(poll, ranks, community="TerraceTalk"):
    ts = dt.datetime(2026, 3, 2, 0, poll, 0, 123457)
    return [(poll, ts, community, r, f"{community[:2]}{poll}{r:02d}", f"title {r}", None, 1.7e9, 10 * r, 0, r, 10 * r)
            for r in ranks]


def _publish_in_parts(spark, workdir, parts, **options):
    """Land each part as a file of its own and publish what has landed."""
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schemas.LISTINGS).coalesce(1).write.parquet(f"{workdir}/listings/part{i}")
    return publish_jobs.publish_stored_polls(spark, f"{workdir}/listings/*", data_dir(SF), workdir,
                                             max_files_per_trigger=1, **options)


def _published_at_once(spark, parts):
    listings = spark.createDataFrame([row for rows in parts for row in rows], schemas.LISTINGS)
    tables = [spark.read.parquet(f"{data_dir(SF)}/{t}.parquet") for t in ("authors", "comments")]
    return publish_jobs.submissions_to_publish(listings, *tables)


def test_snapshot_stream_skips_a_poll_landing_again(spark, workdir):
    both = [[*_made_up_poll(poll, range(1, 13)), *_made_up_poll(poll, range(1, 4), "OffsideWire")] for poll in (1, 2)]
    out = _publish_in_parts(spark, workdir, [*both, both[0]])
    counts = {(r["topic"], r["poll_id"], r["community"]): r["count"]
              for r in out.groupBy("topic", "poll_id", "community").count().collect()}
    assert counts == {
        (schemas.SUBMISSION_TOPIC, 1, "TerraceTalk"): 10, (schemas.SUBMISSION_TOPIC, 1, "OffsideWire"): 3,
        (schemas.SUBMISSION_TOPIC, 2, "TerraceTalk"): 10, (schemas.SUBMISSION_TOPIC, 2, "OffsideWire"): 3,
        (schemas.PROFILE_TOPIC, 1, "TerraceTalk"): 1, (schemas.PROFILE_TOPIC, 1, "OffsideWire"): 1,
        (schemas.PROFILE_TOPIC, 2, "TerraceTalk"): 1, (schemas.PROFILE_TOPIC, 2, "OffsideWire"): 1,
    }


def test_snapshot_stream_waits_for_a_poll_that_lands_in_parts(spark, workdir):
    # The best ranks land last, another poll and a copy in between.
    parts = [_made_up_poll(1, range(6, 20)), _made_up_poll(2, range(1, 15)), _made_up_poll(1, range(8, 12)),
             [*_made_up_poll(1, range(1, 6)), *_made_up_poll(1, [2, 1], "OffsideWire")]]
    out = _publish_in_parts(spark, workdir, parts)
    cols = ["poll_id", "community", "id", "value"]
    assert _rows(out.where(F.col("topic") == schemas.SUBMISSION_TOPIC), cols) == _rows(_published_at_once(spark, parts), cols)
    assert out.where(F.col("topic") == schemas.PROFILE_TOPIC).count() == 3
    # A run without news publishes nothing, and a new poll is published by itself.
    assert _publish_in_parts(spark, workdir, []).count() == out.count()
    spark.createDataFrame(_made_up_poll(3, [1]), schemas.LISTINGS).write.parquet(f"{workdir}/listings/new")
    assert _publish_in_parts(spark, workdir, []).count() == out.count() + 2
    assert {r.timestamp for r in out.where("poll_id = 1").select("timestamp").collect()} == {
        dt.datetime(2026, 3, 2, 0, 1, 0, 123457)}


def test_snapshot_stream_gives_up_waiting_once_nothing_more_lands(spark, workdir):
    def publish(poll, **options):
        spark.createDataFrame(_made_up_poll(poll, [1, 2]), schemas.LISTINGS).write.parquet(f"{workdir}/listings/{poll}")
        publish_jobs.start_snapshot_stream(
            spark, f"{workdir}/listings/*", data_dir(SF), f"{workdir}/out", f"{workdir}/ck", f"{workdir}/closings",
            trigger=FINITE, patience_seconds=0, **options).awaitTermination()
        rows = publish_jobs.read_published(spark, f"{workdir}/out").where(F.col("topic") == schemas.SUBMISSION_TOPIC)
        return {r.poll_id for r in rows.collect()}

    # A short listing may be incomplete; it goes out when later polls arrive.
    assert publish(1) == set()
    assert 1 in publish(2)


def test_listings_to_summaries_equals_its_sql(spark):
    assert_same_rows(publish_jobs.listings_to_summaries(spark, data_dir(SF)), publish_jobs.LISTINGS_TO_SUMMARIES_SQL, SF)


def test_summaries_do_not_depend_on_landing_or_restarts(spark):
    whole = [[*_made_up_poll(poll, range(1, 15)), *_made_up_poll(poll, range(1, 4), "OffsideWire")] for poll in (1, 2, 3)]
    # Poll 1 lands twice, poll 2 late and in parts with its best ranks last.
    parts = [whole[0], whole[1][5:], whole[2], whole[0], whole[1][:5]]

    def summaries(landings, **options):
        folder = tempfile.mkdtemp(prefix="threadscope-run-")
        _publish_in_parts(spark, folder, landings)
        if options:
            with pytest.raises(StreamingQueryException):
                publish_jobs.summarise_published(spark, folder, **options)
        return _rows(publish_jobs.summarise_published(spark, folder), ["poll_id", "submissions", *schemas.SUMMARY_LABELS])

    def stop(_):
        raise RuntimeError("stop between writes (made up for the test)")

    expected = [(poll, 13, None, "title 1", "title 10", "title 10", None) for poll in (1, 2, 3)]
    assert summaries(whole) == expected
    assert summaries(parts) == expected
    assert summaries(parts, between_writes=stop) == expected
