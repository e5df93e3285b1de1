"""Live thread counts, batch reports and stream audits, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from threadscope import schemas
from threadscope.functions.timeutil import utc_day
from threadscope.operators.enrich import thread_depth_counts
from threadscope.operators.leaders import batch_summary, submissions_with_batch
from threadscope.plans import state_jobs
from threadscope.sources.sinks import read_summary, write_summary
from threadscope.sources.topic_log import TopicLog
from threadscope.streaming import audits, jobs, store, threads
from threadscope.streaming.sources import decoded_submission_stream, topic_stream

FINITE = {"availableNow": True}
START = dt.datetime(2026, 3, 1)


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


# --- counts of threads ---------------------------------------------------------------

COMMENTS = [  # comment, post, parent
    ("a", "p", None), ("b", "p", "a"), ("c", "p", "b"), ("d", "p", "a"), ("e", "p", "gone"), ("f", "p", "x"),
    ("x", "q", None), ("y", "q", "y"), ("only", "r", "gone"), ("b2", "q", "a"), ("A", "q", None), ("g", "q", "x"),
]


def _expected_counts(comments) -> dict:
    out = {}
    for post in {c[1] for c in comments}:
        mine = {c[0]: c[2] for c in comments if c[1] == post}
        parents = [mine.get(parent, "missing") for parent in mine.values() if parent is not None]
        out[post] = (sum(parent is None for parent in mine.values()), parents.count(None), parents.count("missing"))
    return out


@pytest.mark.parametrize("order", range(3))
def test_thread_counts_in_any_order_of_landing(spark, workdir, order):
    """Counts are right after every landing, and a restart lies between them."""
    rows = COMMENTS + COMMENTS[:4]  # some land twice
    random.Random(order).shuffle(rows)
    landed = []
    for part in (rows[:5], rows[5:6], rows[6:]):
        landed += part
        spark.createDataFrame(part, "comment_id string, submission_id string, parent_id string").write.mode(
            "append").parquet(f"{workdir}/comments")
        found = threads.count_landed_threads(spark, f"{workdir}/comments", workdir)
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == _expected_counts(landed)
    counted = thread_depth_counts(spark.read.parquet(f"{workdir}/comments"))
    assert _rows(counted) == _rows(found.drop("waiting"))


# --- reports of the storing stream ------------------------------------------------------

def _message(offset: int, payload: str | None, topic: str = schemas.SUBMISSION_TOPIC, minute: int = 0) -> tuple:
    return (topic, 0, offset, START + dt.timedelta(minutes=minute), payload and bytearray(payload.encode()))


LANDINGS = [
    [_message(0, '{"author": "u1", "title": "b", "upvotes": 5, "score": 1}'), _message(1, "cut off {"), _message(2, None),
     _message(3, '{"author": "u2", "title": "a", "upvotes": 5, "downvotes": 2}'), _message(3, '{"author": "u2", "title": "a", "upvotes": 5, "downvotes": 2}')],
    [_message(0, "{}", schemas.PROFILE_TOPIC)],
    [_message(4, "[]")],
]
REPORTS = [(0, 4, 2, "u1", "a", "a", "b", "u1"), (1, 0, 0, *[None] * 5), (2, 1, 1, *[None] * 5)]


def test_every_batch_is_reported_when_it_ends(spark, workdir):
    told = []

    def tell(report: dict) -> None:
        told.append(tuple(report[name] for name in ("batch_id", "row_count", "undecodable", *schemas.SUMMARY_LABELS)))
        if len(told) == 1:
            raise RuntimeError("stop before the batch is committed (made up for the test)")

    def run() -> None:
        records = decoded_submission_stream(topic_stream(spark, f"{workdir}/log"))
        store.start_reported_store(records, f"{workdir}/raw", f"{workdir}/reports", f"{workdir}/ck", FINITE,
                                   tell).awaitTermination()

    for landing in LANDINGS:
        spark.createDataFrame(landing, schemas.MESSAGES).write.mode("append").parquet(f"{workdir}/log")
        if not told:
            with pytest.raises(StreamingQueryException):
                run()
        run()
    assert told == [REPORTS[0], *REPORTS]
    reports = store.read_reports(spark, f"{workdir}/reports")
    assert _rows(reports) == REPORTS
    stored = {r["batch_id"]: r["count"] for r in store.read_raw(spark, f"{workdir}/raw").groupBy("batch_id").count().collect()}
    assert stored == {r[0]: r[1] for r in REPORTS if r[1]}


# --- audits ------------------------------------------------------------------------------

def test_deliveries_late_or_lost_are_listed_once_in_any_order(spark, workdir):
    published = [(0, i, f"id{i}", START + dt.timedelta(hours=(7 * i) % 40)) for i in range(12)]
    delays = {i: dt.timedelta(seconds=s) for i, s in enumerate([5, 60, 61, 600, 5, 0, 5, 5, 86_400, 5])}  # 10 and 11: never
    stored = [(0, i, published[i][3] + delay) for i, delay in delays.items()]
    expected = sorted(([*published[i], published[i][3] + delays[i], "late"] for i in (2, 3, 8)), key=str) + [
        [*published[i], None, "lost"] for i in (10, 11)]

    for name, parts in {"sent first": [(published, []), ([], stored)], "stored first": [([], stored), (published, [])],
                        "mixed": [(published[6:], stored[:5]), (published[:8], stored[3:])]}.items():
        folder = f"{workdir}/{name.replace(' ', '-')}"
        for last, (sent, kept) in enumerate(parts):
            spark.createDataFrame(sent, audits.PUBLISHED).write.mode("append").parquet(f"{folder}/published")
            spark.createDataFrame(kept, audits.STORED).write.mode("append").parquet(f"{folder}/stored")
            found = audits.audit_deliveries(spark, f"{folder}/published", f"{folder}/stored", folder, close=last == 1)
        assert _rows(found) == sorted(map(tuple, expected), key=str), name


def test_saved_keys_against_a_damaged_copy(spark, workdir):
    log = spark.createDataFrame([_message(i % 10, "{}") for i in range(15)], schemas.MESSAGES)
    for part in (log.where("offset < 4"), log):
        part.write.mode("append").parquet(f"{workdir}/log")
        jobs.start_clean_copy(topic_stream(spark, f"{workdir}/log"), f"{workdir}/clean", f"{workdir}/ck", FINITE).awaitTermination()
    copy = spark.read.parquet(f"{workdir}/clean")
    assert audits.compare_keys(audits.seen_keys(spark, f"{workdir}/ck"), copy).isEmpty()
    damaged = copy.where("offset <> 3").unionByName(spark.createDataFrame([_message(77, None)], schemas.MESSAGES))
    assert _rows(audits.compare_keys(audits.seen_keys(spark, f"{workdir}/ck"), damaged)) == [
        (schemas.SUBMISSION_TOPIC, 0, 3, "missing_in_copy"), (schemas.SUBMISSION_TOPIC, 0, 77, "missing_in_state")]


def test_lost_batches_are_stored_once(spark, workdir):
    log = spark.createDataFrame([_message(i, f'{{"author": "u{i}", "upvotes": {i}}}', minute=i // 2) for i in range(8)],
                                schemas.MESSAGES)
    rows = submissions_with_batch(log)
    first = rows.agg(F.min("batch_id")).first()[0]
    # The batches of minutes 1 and 3 were never stored.
    stored = rows.where(~F.col("batch_id").isin(first + 2, first + 6)).withColumn("author", F.lit("as it was"))
    (stored.withColumn("recovered", F.lit(False)).withColumn("day", utc_day(F.col("timestamp")))
     .write.partitionBy("recovered", "day").parquet(f"{workdir}/raw"))
    write_summary(batch_summary(stored), f"{workdir}/summary")
    for _ in range(2):
        found = state_jobs.recover_batches(log, f"{workdir}/raw", f"{workdir}/summary")
        assert {r.batch_id - first: (r.raw_rows, r.recovered, r.most_upvoted_author) for r in found.collect()} == {
            0: (2, False, "as it was"), 2: (2, True, "u3"), 4: (2, False, "as it was"), 6: (2, True, "u7")}
    assert spark.read.parquet(f"{workdir}/raw").count() == 8
    assert read_summary(spark, f"{workdir}/summary").count() == 4


# --- the topic log by position ---------------------------------------------------------------

@pytest.mark.parametrize("starting, expected", [
    ("latest", {0: [5, 6, 7], 1: [5, 6, 7], 2: [5, 6, 7], 3: [5, 6, 7]}),
    ("earliest", {0: list(range(8)), 1: list(range(8)), 2: list(range(8)), 3: [5, 6, 7]}),
    ('{"0": "latest", "1": "earliest", "2": 3}', {0: [5, 6, 7], 1: list(range(8)), 2: [3, 4, 5, 6, 7], 3: [5, 6, 7]}),
])
def test_positions_survive_a_restart_in_the_checkpoint_alone(spark, workdir, starting, expected):
    def land(partitions, offsets):
        rows = [(topic, p, o, START, bytearray(b"{}")) for topic in (schemas.SUBMISSION_TOPIC, schemas.PROFILE_TOPIC)
                for p in partitions for o in offsets]
        spark.createDataFrame(rows, schemas.MESSAGES).write.mode("append").parquet(f"{workdir}/log")

    def run(starting: str) -> None:
        log = (spark.readStream.format("topic_log").options(topic=schemas.SUBMISSION_TOPIC, starting=starting)
               .load(f"{workdir}/log"))
        (log.writeStream.format("parquet").option("path", f"{workdir}/out").option("checkpointLocation", f"{workdir}/ck")
         .trigger(availableNow=True).start().awaitTermination())

    spark.dataSource.register(TopicLog)
    land(range(3), range(5))
    run(starting)
    land(range(4), range(5, 8))
    run("latest")  # asked again, but only the checkpoint counts
    read = spark.read.schema(schemas.MESSAGES).parquet(f"{workdir}/out")
    assert {row.topic for row in read.collect()} == {schemas.SUBMISSION_TOPIC}
    assert {p: sorted(r.offset for r in read.where(F.col("partition") == p).collect()) for p in range(4)} == expected
