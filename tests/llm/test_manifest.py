"""Merkle proofs against a tree built with plain lists, on made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from threadscope.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, kept int"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of digests, and for each the digests beside its path."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for proof, place in zip(proofs, places, strict=True):
            run, at = runs[place // 3], place % 3
            proof.append(("".join(run[:at]), "".join(run[at + 1:])))
        places, nodes = [p // 3 for p in places], [_digest("".join(run)) for run in runs]
    return nodes[0], proofs


def _expected(rows: list[tuple]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(members, *_tree([_leaf(r) for r in members]))
             for members in (sorted(groups[s], key=lambda r: r[0]) for s in sources)]
    root, above = _tree([subroot for _, subroot, _ in trees])
    return {row[0]: (_leaf(row), subroot, root, _digest("".join(a + b for a, b in proof + top)))
            for (members, subroot, proofs), top in zip(trees, above, strict=True)
            for row, proof in zip(members, proofs, strict=True)}


@pytest.fixture(scope="module")
def rows():
    """More rows in one source than a block holds; sources with one to four rows;
    nulls, an empty and a long text, and names that the operator uses itself."""
    hot = [(i, "hot", "en", i % 7, f"text {i}\nnext line", "x", 1) for i in range(manifest.BLOCK + 40)]
    few = [(10_000 + 10 * s + i, f"é{s}", None, None, "a\n\nb" * s, None, None) for s in range(12) for i in range(s % 4 + 1)]
    odd = [(20_000, None, None, None, None, None, None), (20_001, None, "", 0, "", "y", 2),
           (20_002, "ü", "de", 5, "long\n" * 200_000, "z", 3), (-5, "hot", "中", 1, "😀", "", 4)]
    return hot + few + odd


def test_proofs_equal_a_plain_tree(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    damaged = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = manifest.check_copy(table, damaged).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == _expected(rows)
    assert len(found) == len(rows)
    whole = {row[0]: row[0] % 2 != 0 or "\n" not in (row[4] or "") for row in rows}
    assert {r.doc_id: r.verified for r in found} == whole
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_repeated_rows_and_null_ids_have_proofs_of_their_own(spark):
    rows = [(1, "a", "en", 1, "same", "", 0)] * 3 + [(None, None, None, None, None, None, None)] * 2
    found = manifest.check_copy(spark.createDataFrame(rows, SCHEMA), F.col("text")).collect()
    assert len(found) == 5 and all(r.verified for r in found)
    assert len({r.proof_sha256 for r in found if r.doc_id == 1}) == 1  # equal siblings


def test_one_row_is_its_own_root_and_none_give_none(spark):
    table = spark.createDataFrame([(1, "a", "en", 1, "only", "", 0)], SCHEMA)
    [row] = manifest.check_copy(table, F.col("text")).collect()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == _digest("")
    assert manifest.check_copy(table.where("false"), F.col("text")).collect() == []
