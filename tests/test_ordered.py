"""Blocked ordered scans against a plain sequential scan, with tiny blocks so
that almost every row sits at a block boundary (rows are made up)."""

import random

import pytest
from pyspark.sql import functions as F

from threadscope.operators.ordered import blocked_gap_sessions, blocked_lag, blocked_running_max


def _rows(seed):
    rng = random.Random(seed)
    rows = []
    for key in ("hot", "cold", "x"):
        n = 300 if key == "hot" else rng.randint(1, 20)
        t = 0
        for i in range(n):
            t += rng.choice([0, 1, 2, 3, 5, 8, 13, 40])
            rows.append((key, t, i, rng.choice([None, rng.randint(-5, 50)])))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,block", [(1, 7), (2, 1), (3, 50)])
def test_blocked_scans_match_sequential(spark, seed, block):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k STRING, t BIGINT, i INT, v INT")
    blk = F.floor(F.col("t") / block)
    lag = {(r["k"], r["i"]): r["p"] for r in
           blocked_lag(df, ["k"], blk, ["t", "i"], "v", "p").collect()}
    run = {(r["k"], r["i"]): r["m"] for r in
           blocked_running_max(df, ["k"], blk, ["t", "i"], "v", "m", inclusive=False).collect()}
    ses = {(r["k"], r["i"]): r["s"] for r in
           blocked_gap_sessions(df, ["k"], blk, ["t", "i"], "t", 5, "s").collect()}
    ses_ns = {(r["k"], r["i"]): r["s"] for r in
              blocked_gap_sessions(df, ["k"], blk, ["t", "i"], "t", 5, "s", strict=False).collect()}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        prev, best, start, start_ns, prev_t = None, None, None, None, None
        for first, (_, t, i, v) in zip([True] + [False] * len(seq), seq):
            assert lag[(key, i)] == prev
            assert run[(key, i)] == best
            if first or t - prev_t > 5:
                start = t
            if first or t - prev_t >= 5:
                start_ns = t
            assert ses[(key, i)] == start
            assert ses_ns[(key, i)] == start_ns
            prev, prev_t = v, t
            best = v if best is None else (best if v is None else max(best, v))


@pytest.mark.parametrize("accuracy, slack", [(20, 2), (10_000, 2), (20, 0), (100, 0)])
def test_lower_quantiles_exact_with_narrow_or_missed_brackets(spark, accuracy, slack):
    from threadscope.operators.sketches import lower_quantiles
    rng = random.Random(accuracy)
    rows = [("hot", rng.choice([rng.randint(-50, 50), 7, 7, 7])) for _ in range(3000)]
    rows += [("small", rng.randint(0, 3)) for _ in range(5)] + [("one", 42), ("nulls", None), ("nulls", 1)]
    df = spark.createDataFrame(rows, "g STRING, v INT")
    probs = {"q10": 0.1, "q50": 0.5, "q90": 0.9, "q99": 0.99, "q0": 0.0, "q100": 1.0}
    got = {r["g"]: tuple(r[k] for k in probs) for r in
           lower_quantiles(df, ["g"], "v", probs, accuracy=accuracy, slack=slack).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        exp = tuple(min(v for v in vals if sum(1 for x in vals if x <= v) * 1_000_000 >= round(p * 1_000_000) * len(vals))
                    for p in probs.values())
        assert got[g] == exp, g
