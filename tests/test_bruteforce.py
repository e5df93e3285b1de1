"""Queries without reference SQL, checked against plain pandas/Python
versions over the same tables."""

import json

import numpy as np
import pandas as pd
import pytest
import regex

from threadscope import schemas
from threadscope.plans import listing_jobs, log_jobs

from .conftest import data_dir

SFS = ["sf0.01", "odd"]
APPROX_SFS = ["sf0.01", "odd", "sf0.1"]


def _pdf(spark, sf, table):
    return spark.read.schema(schemas.LANDING[table]).parquet(f"{data_dir(sf)}/{table}.parquet").toPandas()


def _records(spark, sf, topic=None):
    m = _pdf(spark, sf, "messages").drop_duplicates(["topic", "partition", "offset"])
    return m if topic is None else m[m.topic == topic]


def _listings(spark, sf):
    return _pdf(spark, sf, "listings").drop_duplicates(["poll_id", "community", "hot_rank"])


@pytest.mark.parametrize("sf", SFS)
def test_dedup_messages(spark, sf):
    m = _records(spark, sf, schemas.SUBMISSION_TOPIC).sort_values(["timestamp", "partition", "offset"])
    keep = set()
    last = {}
    for r in m.itertuples():
        if r.value is None:
            keep.add((r.partition, r.offset))
            continue
        v = bytes(r.value)
        prev = last.get(v)
        if prev is None or (r.timestamp - prev).total_seconds() > 30:
            keep.add((r.partition, r.offset))
        last[v] = r.timestamp
    got = {(r["partition"], r["offset"]) for r in log_jobs.dedup_messages(spark, data_dir(sf)).collect()}
    assert got == keep


@pytest.mark.parametrize("sf", SFS)
def test_profile_versions_and_growth(spark, sf):
    p = log_jobs.decode_profiles(spark, data_dir(sf)).toPandas()
    p = p[p.name.notna()].sort_values(["timestamp", "partition", "offset"])
    expect = []
    for name, g in p.groupby("name", sort=False):
        prev = object()
        starts = []
        for r in g.itertuples():
            content = (r.description, r.created_utc, r.url, r.nsfw,
                       None if r.rules is None else tuple(r.rules))
            if content != prev:
                starts.append((r.timestamp, content))
            prev = content
        for i, (ts, content) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            expect.append((name, i + 1, ts, nxt, content))
    from threadscope.plans import state_jobs
    got = []
    for r in state_jobs.profile_versions(spark, data_dir(sf)).collect():
        content = (r["description"], r["created_utc"], r["url"], r["nsfw"],
                   None if r["rules"] is None else tuple(r["rules"]))
        got.append((r["name"], r["version"], pd.Timestamp(r["valid_from"]),
                    None if r["valid_to"] is None else pd.Timestamp(r["valid_to"]), content))
    norm = lambda rows: sorted((a, b, c.tz_localize(None) if c.tzinfo else c,
                                None if d is None else (d.tz_localize(None) if d.tzinfo else d), e)
                               for a, b, c, d, e in rows)
    assert norm(got) == norm(expect)

    g = p[p.subscribers.notna()].copy()
    g["day"] = g.timestamp.dt.tz_localize(None).dt.date if g.timestamp.dt.tz is None else \
        g.timestamp.dt.tz_convert("UTC").dt.date
    last = g.sort_values(["timestamp", "partition", "offset"]).groupby(["name", "day"]).tail(1)
    last = last.sort_values(["name", "day"])
    last["change"] = last.groupby("name").subscribers.diff()
    expect_g = {(r.name, r.day): (int(r.subscribers), None if pd.isna(r.change) else int(r.change))
                for r in last.itertuples()}
    got_g = {(r["name"], r["day"]): (r["subscribers"], r["change"])
             for r in log_jobs.subscriber_growth(spark, data_dir(sf)).collect()}
    assert got_g == expect_g


@pytest.mark.parametrize("sf", SFS)
def test_unknown_fields(spark, sf):
    m = _records(spark, sf)
    counts, first = {}, {}
    for r in m.itertuples():
        if r.value is None or r.topic not in schemas.TOPIC_FIELDS:
            continue
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(obj, dict):
            continue
        for k in set(obj) - set(schemas.TOPIC_FIELDS[r.topic]):
            counts[(r.topic, k)] = counts.get((r.topic, k), 0) + 1
            first[(r.topic, k)] = min(first.get((r.topic, k), r.timestamp), r.timestamp)
    got = {(r["topic"], r["field"]): r["records"] for r in log_jobs.unknown_fields(spark, data_dir(sf)).collect()}
    assert got == counts


@pytest.mark.parametrize("sf", SFS)
def test_decode_quality_totals(spark, sf):
    rows = log_jobs.decode_quality_hourly(spark, data_dir(sf)).collect()
    assert all(r["full"] + r["partial"] + r["unparsed"] == r["records"] for r in rows)
    total = len(_records(spark, sf).query("topic in @schemas.TOPIC_FIELDS.keys()"))
    assert sum(r["records"] for r in rows) == total


@pytest.mark.parametrize("sf", SFS)
def test_titles_and_terms(spark, sf):
    lst = _pdf(spark, sf, "listings")
    norm = lst.assign(t=lst.title.map(lambda t: regex.sub(r"\s+", " ", t).strip().lower()))
    grp = norm.groupby("t").agg(posts=("id", "nunique"), communities=("community", "nunique"), first_id=("id", "min"))
    expect = {k: (r.posts, r.communities, r.first_id) for k, r in grp[grp.posts >= 2].iterrows()}
    got = {r["title_norm"]: (r["posts"], r["communities"], r["first_id"])
           for r in listing_jobs.duplicate_titles(spark, data_dir(sf)).collect()}
    assert got == expect

    d = lst.drop_duplicates(["poll_id", "community", "hot_rank"]).sort_values(
        ["polled_at", "poll_id", "hot_rank", "community"])
    first = d.groupby("id").head(1)
    counts = {}
    for r in first.itertuples():
        day = r.polled_at.tz_convert("UTC").date() if r.polled_at.tzinfo else r.polled_at.date()
        for w in {w for w in regex.findall(r"[\p{L}\p{Nd}]+", r.title.lower()) if len(w) >= 3}:
            counts[(day, w)] = counts.get((day, w), 0) + 1
    expect_t = {}
    for (day, w), n in sorted(counts.items(), key=lambda kv: (kv[0][0], -kv[1], kv[0][1])):
        rank = len([k for k in expect_t if k[0] == day]) + 1
        if rank <= 20:
            expect_t[(day, rank)] = (w, n)
    got_t = {(r["day"], r["rank"]): (r["word"], r["posts"])
             for r in listing_jobs.trending_title_terms(spark, data_dir(sf)).collect()}
    assert got_t == expect_t


@pytest.mark.parametrize("sf", APPROX_SFS)
def test_approximate_queries_within_bounds(spark, sf):
    lst = _listings(spark, sf)
    day = lst.polled_at.dt.tz_convert("UTC").dt.date if lst.polled_at.dt.tz is not None else lst.polled_at.dt.date
    exact = lst.assign(day=day).groupby(["community", "day"]).author.nunique()
    for r in listing_jobs.approx_distinct_authors(spark, data_dir(sf)).collect():
        e = exact[(r["community"], r["day"])]
        assert abs(r["approx_authors"] - e) <= 0.05 * e + 1

    for r in listing_jobs.approx_score_quantiles(spark, data_dir(sf)).collect():
        s = lst[lst.community == r["community"]].score
        assert r["n"] == len(s)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert (s < v).sum() <= (q + 0.01) * len(s) and (s <= v).sum() >= (q - 0.01) * len(s)

    n = len(lst)
    counts = lst.author.value_counts()
    got = {r["author"]: r["approx_count"] for r in listing_jobs.approx_heavy_authors(spark, data_dir(sf)).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    for a, c in got.items():
        assert counts[a] >= 0.005 * n and abs(c - counts[a]) <= 0.001 * n
