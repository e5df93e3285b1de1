"""Strict decoding of message payloads; all payloads are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from threadscope.functions.messages import decoded_profiles, decoded_submissions
from threadscope.operators.messages import unknown_fields

SUBMISSIONS = {
    '{"title": "a", "upvotes": 5}': ("a", 5),
    '{"title": 1.50, "upvotes": "5"}': ("1.50", None),
    '{"title": true, "upvotes": 5}': (None, 5),
    '{"meta": {"title": 5}, "title": 7}': ("7", None),
    '{"title": 7.0, "meta": {"title": 5}}': ("7.0", None),
    '{"meta": {"title": 5}}': (None, None),
    '{"t\\u0069tle": 8}': ("8", None),
    '{"title": 1, "title": -2.50}': ("-2.50", None),
    '{"title": 5, "title": "a"}': ("a", None),
    '{"title": {"a": 1}, "upvotes": 5}': (None, 5),
    '{"title": ["a"], "upvotes": 5}': (None, 5),
    '{"title": "a", "upvotes": 99999999999}': ("a", None),
    '{"title": "a", "upvotes": 5} junk': (None, None),
    '{"title": "a"}{"title": "b"}': (None, None),
    "{'title': 'a'}": (None, None),
    '{"title": "a", "upvotes": NaN}': (None, None),
    '[{"title": "a"}]': (None, None),
    '{"title": "a': (None, None),
    "": (None, None),
    "{}": (None, None),
}


def _messages(spark, payloads, topic):
    return spark.createDataFrame([(topic, 0, i, p) for i, p in enumerate(payloads)],
                                 "topic string, partition int, offset bigint, text string").select(
        "topic", "partition", "offset", F.current_timestamp().alias("timestamp"), F.encode("text", "UTF-8").alias("value"))


def test_submission_fields_need_their_json_type(spark):
    rows = decoded_submissions(_messages(spark, SUBMISSIONS, "forum.submissions")).orderBy("offset").collect()
    assert [(r.title, r.upvotes) for r in rows] == list(SUBMISSIONS.values())


@pytest.mark.parametrize("payload, field, value", [
    ('{"created_utc": "NaN"}', "created_utc", None),
    ('{"name": 5}', "name", None),
    ('{"name": "5"}', "name", "5"),
    ('{"created_utc": 12}', "created_utc", 12.0),
    ('{"url": {"a": 1}}', "url", None),
    ('{"rules": ["a", 1]}', "rules", None),
    ('{"rules": ["b", "a", "b"]}', "rules", ["b", "a", "b"]),
    ('{"rules": []}', "rules", []),
])
def test_profile_fields_need_their_json_type(spark, payload, field, value):
    assert decoded_profiles(_messages(spark, [payload], "forum.profiles")).first()[field] == value


def test_unknown_fields_of_whole_objects_only(spark):
    payloads = ['{"ID": 1}', '{"other": 1} junk', "{'quoted': 1}", '{"id": "a"}']
    rows = unknown_fields(_messages(spark, payloads, "forum.submissions")).collect()
    assert [(r.field, r.records) for r in rows] == [("ID", 1)]
