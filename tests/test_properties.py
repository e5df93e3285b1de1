"""Property tests on generated rows (generated rows are made up for the tests)."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from threadscope import schemas
from threadscope.functions.messages import decoded_submissions, encode_record
from threadscope.operators import leaders, quality

small_int = st.one_of(st.none(), st.integers(-3, 3), st.just(-2147483648), st.just(2147483647))
label = st.one_of(st.none(), st.sampled_from(["a", "B", "b", "é", " a", "a "]))
row = st.tuples(st.integers(0, 2), label, label, small_int, small_int, small_int, small_int, small_int)
COLS = "batch_id BIGINT, title STRING, author STRING, upvotes INT, downvotes INT, num_comments INT, score INT, comment_karma INT"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _expected(rows):
    out = {}
    for b in sorted({r[0] for r in rows}):
        grp = [r for r in rows if r[0] == b]
        res = []
        for metric, lab in ((3, 2), (4, 1), (5, 1), (6, 1), (7, 2)):
            key = lambda r: (r[metric] is None, -(r[metric] or 0), r[lab] is None, (r[lab] or "").encode())
            res.append(min(grp, key=key)[lab])
        out[b] = tuple(res)
    return out


@SETTINGS
@given(st.lists(row, min_size=1, max_size=12))
def test_fused_leaders_equal_sorting(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    got = {r["batch_id"]: tuple(r)[1:] for r in leaders.batch_summary(df).collect()}
    assert got == _expected(rows)
    shuffled = df.repartition(3).orderBy(F.rand(7))
    assert {r["batch_id"]: tuple(r)[1:] for r in leaders.batch_summary(shuffled).collect()} == got


text = st.one_of(st.none(), st.text(max_size=8))
record = st.tuples(text, text, text, st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
                   *[st.one_of(st.none(), st.integers(-2**31, 2**31 - 1))] * 7)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=6))
def test_decode_inverts_encode(spark, records):
    df = spark.createDataFrame(records, schemas.SUBMISSION)
    enc = df.select(F.monotonically_increasing_id().alias("offset"), F.lit(0).alias("partition"),
                    F.current_timestamp().alias("timestamp"), encode_record(*schemas.SUBMISSION_FIELDS).alias("value"),
                    *schemas.SUBMISSION_FIELDS)
    back = decoded_submissions(enc.select("partition", "offset", "timestamp", "value"))
    key = lambda t: tuple((v is None, str(v)) for v in t)
    got = sorted((tuple(r[f] for f in schemas.SUBMISSION_FIELDS) for r in back.collect()), key=key)
    exp = sorted((tuple(r) for r in records), key=key)
    assert got == exp


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=300)), st.integers(0, 300)), min_size=1, max_size=8))
def test_sink_contract_loses_no_row(spark, pairs):
    rows = [(i, t, "x" * n, None) for i, (t, n) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "offset BIGINT, id STRING, title STRING, author STRING")
    out = {r["offset"]: r for r in quality.check_sink_contract(df).collect()}
    assert len(out) == len(rows)
    for i, t, title, _ in rows:
        bad = [c for c, v in (("id", t), ("title", title)) if v is not None and len(v) > 255]
        assert out[i]["accepted"] == (not bad)
        assert out[i]["reason"] == (",".join(bad) or None)
