"""The secret scan and its ledger, on made-up texts and credentials."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from threadscope.llm import secret_scan
from threadscope.session import workspace

# Made up for these tests: none of these values opens anything.
KEY = "AKIA" + "Z9" * 8
HEX = "0123456789abcdef" * 2
TEXTS = [
    f"password = hunter22 and {KEY} and {HEX}", "Api_Key:'abcdef' apikey=\"short\" token  =  'x/y+z='", None, "",
    "secret=token:abcdefg", "secret=token=abcdefg", f"{KEY}{KEY}", KEY[:-1], HEX[:23] + "g" + HEX, "ſecret=abcdefgh toKen=abcdefgh",
    "é中😀 passwd: 123456.", "PASSWORD\n=abcdefgh", "pass word=abcdefgh " * 50_000 + f"token={HEX}", "nothing to see",
]
SCHEMA = "path string, commit int, body string, blob string, secrets int"


def _plain(text: str | None) -> list[tuple]:
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name)
                     for name in ("password", "passwd", "secret", "token", "api_?key"))
    value = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", f"({names}){value}", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    return sorted((m.start(), place, m.end(), kind) for place, (kind, pattern, group, least) in enumerate(kinds, 1)
                  for m in re.finditer(pattern, text or "") if len(m[group]) >= least)


@pytest.fixture
def versions(spark):
    # Every text stands at two paths, once under a null name.
    rows = [(name, i, text, "own", 7) for i, text in enumerate(TEXTS) for name in (f"file{i}", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _found(scanned) -> dict:
    return {(r.path.path, r.path.commit): [tuple(s) for s in r.secrets] for r in scanned.collect()}


def test_findings_equal_plain_matching_at_every_path(spark, versions):
    found = secret_scan.scan(versions, ["path", "commit"], "body", workspace(spark, "ledger"))
    assert found.count() == 2 * len(TEXTS)
    assert _found(found) == {(name, i): _plain(text) for i, text in enumerate(TEXTS) for name in (f"file{i}", None)}


def test_only_new_contents_and_changed_rules_are_scanned(spark, versions):
    ledger = workspace(spark, "ledger")

    def entries(kind: str | None = None) -> int:
        held = secret_scan.read_ledger(spark, ledger)
        return held.where(F.col("kind") == kind).count() if kind else held.count()

    contents = len({text or "" for text in TEXTS})
    secret_scan.scan(versions, ["path", "commit"], "body", ledger)
    assert entries() == 3 * contents
    # A new version of a file that holds known contents, and one that is new.
    later = versions.unionByName(spark.createDataFrame(
        [("file0", 99, TEXTS[4], "", 0), ("file1", 99, "token=brandnew", "", 0)], SCHEMA))
    found = _found(secret_scan.scan(later, ["path", "commit"], "body", ledger))
    assert entries() == 3 * (contents + 1)
    assert found["file0", 99] == _plain(TEXTS[4]) and found["file1", 99] == _plain("token=brandnew")
    # A longer least length is a new version of one rule: the others stay as they are.
    stricter = (replace(secret_scan.RULES[0], version=2, least=12), *secret_scan.RULES[1:])
    found = _found(secret_scan.scan(later, ["path", "commit"], "body", ledger, stricter))
    assert entries("assign") == 2 * (contents + 1) and entries("hex") == contents + 1
    assert found["file1", 99] == [] and found["file0", 0] == [s for s in _plain(TEXTS[0]) if s[3] != "assign"]


def test_repeated_rows_stay_and_empty_tables_give_nothing(spark, versions):
    twice = versions.unionByName(versions)
    ledger = workspace(spark, "ledger")
    assert secret_scan.scan(twice, ["path"], "body", ledger).count() == 4 * len(TEXTS)
    assert secret_scan.read_ledger(spark, ledger).groupBy("blob", "kind").count().where("count > 1").isEmpty()
    assert secret_scan.scan(versions.where("false"), ["path"], "body", workspace(spark, "ledger")).count() == 0
