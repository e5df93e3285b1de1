"""Comment-graph jobs against a plain-Python walk of the same threads."""

import random

import pandas as pd
import pytest

from threadscope.operators import threads
from threadscope.sources.landing import read_table

from .conftest import data_dir


def brute(comments: pd.DataFrame):
    c = comments.drop_duplicates("comment_id").set_index("comment_id")
    parent = c["parent_id"].to_dict()
    sub = c["submission_id"].to_dict()
    depth, root = {}, {}
    for cid in c.index:
        path, cur, ok = [], cid, None
        seen = set()
        while True:
            if cur in depth:
                ok = depth[cur] is not None
                break
            if cur in seen:
                ok = False
                break
            seen.add(cur)
            path.append(cur)
            p = parent[cur]
            if p is None or pd.isna(p):
                depth[cur], root[cur] = 1, cur
                path.pop()
                ok = True
                break
            if p not in sub or sub[p] != sub[cur]:
                ok = False
                break
            cur = p
        for node in reversed(path):
            if ok:
                par = parent[node]
                depth[node], root[node] = depth[par] + 1, root[par]
            else:
                depth[node], root[node] = None, None
    children = {}
    for cid in c.index:
        if depth[cid] is not None and depth[cid] > 1:
            children.setdefault(parent[cid], []).append(cid)
    desc = {}
    for cid in sorted((x for x in c.index if depth[x] is not None), key=lambda x: -depth[x]):
        desc[cid] = sum(1 + desc[k] for k in children.get(cid, []))
    # loops over all links (any post)
    loops = {}
    for cid in c.index:
        cur, steps = parent[cid], 0
        chain = [cid]
        while cur is not None and not pd.isna(cur) and cur in sub and steps <= len(sub):
            if cur == cid:
                loops[cid] = (len(chain), min(chain))
                break
            chain.append(cur)
            cur, steps = parent[cur], steps + 1
    return depth, root, desc, children, loops


def made_up_comments(seed: int):
    """Random made-up threads with deep chains, orphans, cross-post links and loops."""
    rng = random.Random(seed)
    rows = []
    for s in range(6):
        ids = [f"s{s}c{i}" for i in range(40)]
        for i, cid in enumerate(ids):
            if i < 3 or rng.random() < 0.05:
                par = None
            elif rng.random() < 0.6:
                par = ids[i - 1]
            else:
                par = ids[rng.randrange(0, i)]
            if rng.random() < 0.03:
                par = "missing"
            rows.append((cid, f"p{s}", par))
    rows.append(("s0c39", "p0", "s1c5"))  # copy with another parent is not allowed; keep ids unique
    rows = [r for r in rows if not (r[0] == "s0c39" and r[2] == "s1c5")]
    rows += [("L1", "p9", "L2"), ("L2", "p9", "L3"), ("L3", "p9", "L1"), ("L4", "p9", "L1"),
             ("X1", "p8", "X2"), ("X2", "p7", "X1"), ("S1", "p6", "S1")]
    rows += rows[:5]  # landing copies
    return pd.DataFrame(rows, columns=["comment_id", "submission_id", "parent_id"])


@pytest.mark.parametrize("source", ["made_up", "sf0.01"])
def test_graph_jobs_match_walk(spark, source):
    if source == "made_up":
        pdf = made_up_comments(7)
        df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                                   "comment_id STRING, submission_id STRING, parent_id STRING")
    else:
        df = read_table(spark, data_dir(source), "comments")
        pdf = df.toPandas()
    depth, root, desc, children, loops = brute(pdf)

    got = {r["comment_id"]: (r["depth"], r["root_id"]) for r in threads.comment_depths(df).collect()}
    assert got == {k: (depth[k], root[k]) for k in depth}

    sizes = {r["comment_id"]: (r["direct_replies"], r["descendants"]) for r in threads.subtree_sizes(df).collect()}
    assert sizes == {k: (len(children.get(k, [])), desc[k]) for k in desc}

    cyc = {r["comment_id"]: (r["cycle_length"], r["cycle_min_id"]) for r in threads.comment_cycles(df).collect()}
    assert cyc == loops

    shape = {r["submission_id"]: r for r in threads.thread_shape(df).collect()}
    c = pdf.drop_duplicates("comment_id")
    for sid, grp in c.groupby("submission_id"):
        d = [depth[x] for x in grp["comment_id"]]
        reach = [x for x in d if x is not None]
        roots = pd.Series([root[x] for x in grp["comment_id"] if root[x] is not None])
        row = shape[sid]
        assert row["comments"] == len(d) and row["reachable"] == len(reach)
        assert row["orphans"] == len(d) - len(reach)
        assert row["max_depth"] == (max(reach) if reach else None)
        assert row["largest_subthread"] == (int(roots.value_counts().max()) if len(roots) else 0)
