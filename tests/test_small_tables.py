"""Jobs over a folder of made-up tables, with results written by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from threadscope import schemas
from threadscope.plans import listing_jobs, log_jobs, publish_jobs
from threadscope.streaming import jobs as stream_jobs

POLLED = dt.datetime(2026, 3, 1, 12)
LISTINGS = [
    (1, POLLED, "TerraceTalk", 1, "p1", "Süd \"Kurve\"", "ann", 1.7e9 + 0.9, 7, 1, 3, 6),
    (1, POLLED, "TerraceTalk", 2, "p2", "two", None, None, 5, 0, None, 5),
    (1, POLLED, "Elsewhere", 1, "p3", "three", "bob", 1.7e9, 1, 0, 0, 1),
]
TABLES = {
    "listings": LISTINGS + LISTINGS[:1],
    "authors": [("ann", -4, 1, None), ("bob", 9, None, 1.0)],
    "comments": [("c1", "p1", None), ("c2", "p1", "c1"), ("c2", "p1", "c1"), ("c3", "p1", "c2"), ("c4", "p2", "gone")],
    "communities": [("TerraceTalk", 10, None, "hi\nthere", 1.5, "/c/TerraceTalk/", False), ("Elsewhere", 1, 1, None, 2.0, "/c/E/", True)],
    "rules": [("TerraceTalk", 4, "Be kind", None, "all"), ("TerraceTalk", 2, "No spam ", "x", "link")],
    "messages": [
        (schemas.SUBMISSION_TOPIC, 0, 0, POLLED, b'{"id": "a", "title": "t", "author": "ann", "post_time": 17.9, "upvotes": 2}'),
        (schemas.SUBMISSION_TOPIC, 0, 1, POLLED, b'{"meta": {"id": 5}, "id": 7.50, "upvotes": "3", "score": 4}'),
        (schemas.SUBMISSION_TOPIC, 0, 1, POLLED, b'{"meta": {"id": 5}, "id": 7.50, "upvotes": "3", "score": 4}'),
        (schemas.SUBMISSION_TOPIC, 1, 0, POLLED, None),
        (schemas.PROFILE_TOPIC, 0, 0, POLLED, b"{}"),
    ],
}
# The submission record of each listing row.
RECORDS = {
    "p1": {"id": "p1", "title": "Süd \"Kurve\"", "author": "ann", "post_time": 1_700_000_000, "upvotes": 7, "downvotes": 1,
           "num_comments": 3, "score": 6, "comment_karma": -4, "first_level_comments_count": 1, "second_level_comments_count": 1},
    "p2": {"id": "p2", "title": "two", "author": None, "post_time": None, "upvotes": 5, "downvotes": 0, "num_comments": None,
           "score": 5, "comment_karma": 0, "first_level_comments_count": 0, "second_level_comments_count": 0},
    "p3": {"id": "p3", "title": "three", "author": "bob", "post_time": 1_700_000_000, "upvotes": 1, "downvotes": 0,
           "num_comments": 0, "score": 1, "comment_karma": 9, "first_level_comments_count": 0, "second_level_comments_count": 0},
}
PROFILE = {"name": "TerraceTalk", "subscribers": 10, "active_users": None, "description": "hi\nthere", "created_utc": 1.5,
           "url": "/c/TerraceTalk/", "nsfw": False, "rules": ["No spam ", "Be kind"]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, rows in TABLES.items():
        rows = [tuple(bytearray(v) if isinstance(v, bytes) else v for v in row) for row in rows]
        spark.createDataFrame(rows, schemas.LANDING[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def _sorted(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_project_submission(spark, folder):
    found = listing_jobs.project_submission(spark, folder).collect()
    names = ["id", "title", "author", "post_time", "upvotes", "downvotes", "num_comments", "score"]
    # One row per landed row, copies included.
    expected = [[RECORDS[row[4]][n] for n in names] for row in TABLES["listings"]]
    assert sorted(([r[n] for n in names] for r in found), key=str) == sorted(expected, key=str)


def test_second_level_comments(spark, folder):
    assert {r[0]: r[1] for r in listing_jobs.second_level_comments(spark, folder).collect()} == {"p1": 1}


def test_encode_messages(spark, folder):
    values = [json.loads(bytes(r.value)) for r in listing_jobs.encode_messages(spark, folder).collect()]
    assert sorted(values, key=lambda v: v["id"]) == list(RECORDS.values())


def test_publish_topics(spark, folder):
    found = [(r.topic, json.loads(bytes(r.value))) for r in publish_jobs.publish_topics(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(
        [(schemas.SUBMISSION_TOPIC, RECORDS["p1"]), (schemas.SUBMISSION_TOPIC, RECORDS["p2"]), (schemas.PROFILE_TOPIC, PROFILE)], key=str)


def test_payload_to_string(spark, folder):
    payloads = [TABLES["messages"][i][4] for i in (0, 1, 3)]
    assert _sorted(log_jobs.payload_to_string(spark, folder)) == sorted([(p and p.decode(), POLLED) for p in payloads], key=str)


def test_flatten_record(spark, folder):
    rows = [("a", "t", "ann", 17, 2, *[None] * 6), ("7.50", *[None] * 6, 4, *[None] * 3), (None,) * 11]
    assert _sorted(log_jobs.flatten_record(spark, folder)) == sorted([(*r, POLLED) for r in rows], key=str)


def test_stream_batch_summary(spark, folder):
    # One micro-batch of three records; where no metric is known, the smallest label wins.
    assert _sorted(stream_jobs.stream_batch_summary(spark, folder)) == [(0, "ann", "t", "t", None, "ann")]
