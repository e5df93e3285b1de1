"""Secrets in texts and all their earlier versions, each content scanned once.

A text is known by the SHA-256 of its content (its blob), wherever and whenever it
occurs. A ledger on shared storage says which blobs were scanned with which version
of which rule, and what was found. A scan reads only contents for which a rule is
due: new blobs, or all of them after a rule has changed. Findings are then joined
back to every path and version that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from threadscope.llm.text_arrays import text_slices
from threadscope.session import cut_lineage
from threadscope.sources.sinks import has_data


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``measured`` has ``least`` characters or
    more. Matches are taken from the left without overlap, before short ones are
    dropped. Whoever changes a rule gives it a new ``version``."""

    kind: str
    version: int
    pattern: str
    least: int
    measured: int = 0

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each match, in code points."""
        return [found.span() for found in re.finditer(self.pattern, text, re.ASCII)
                if len(found[self.measured]) >= self.least]


RULES = (
    # A secret's name, a sign and a value.
    Rule("assign", 1, r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
         least=6, measured=2),
    # The id of a cloud access key.
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=20),
    # Long lower-case hexadecimal numbers. Whole runs of them are matched, so short ones need no match.
    Rule("hex", 1, r"[0-9a-f]{24,}", least=24),
)

LEDGER = "blob binary, kind string, version int, spans array<struct<start: int, end: int>>"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """What has been scanned: a row per blob and rule version, with all spans found."""
    return spark.read.schema(LEDGER).parquet(path) if has_data(spark, path) else spark.createDataFrame([], LEDGER)


def scan(versions: DataFrame, path: list[str], content: str, ledger: str,
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row's secrets, as ``path`` (a struct of the columns named in ``path``,
    such as a file name and a commit) and ``secrets``, an array of ``start``,
    ``place`` (of the rule in ``rules``), ``end`` and ``kind``, sorted.

    Appends to the ledger at the folder ``ledger`` what it lacked. A null content
    counts as an empty one; null paths and repeated rows are kept. If a run is
    interrupted, the next one scans again what the ledger does not hold.
    """
    spark = versions.sparkSession
    placed = versions.select(F.struct(*path).alias("path"), F.coalesce(content, F.lit("")).alias("content"))
    placed = placed.select("path", F.unhex(F.sha2("content", 256)).alias("blob"), "content")
    listing = cut_lineage(placed.drop("content"))
    due = cut_lineage(_due(listing, read_ledger(spark, ledger), rules))
    # Each blob is read at one of its paths, so copies neither travel nor pile up.
    fresh = placed.join(due, ["blob", "path"]).select("blob", "kinds", "content")
    found = fresh.mapInArrow(_scanner(rules), LEDGER).dropDuplicates(["blob", "kind", "version"])
    found.write.mode("append").parquet(ledger)
    return listing.join(_secrets(read_ledger(spark, ledger), rules), "blob", "left").select(
        "path", F.coalesce("secrets", F.array().cast(_SECRETS)).alias("secrets"))


_SECRETS = "array<struct<start: int, place: int, end: int, kind: string>>"


def _due(listing: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The blobs with rules that the ledger does not hold (``kinds``), each at one path."""
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    return (listing.groupBy("blob").agg(F.min("path").alias("path"))
            .select("blob", "path", F.inline(current))
            .join(ledger, ["blob", "kind", "version"], "left_anti")
            .groupBy("blob", "path").agg(F.collect_set("kind").alias("kinds")))


def _scanner(rules: tuple[Rule, ...]):
    """Scans contents with their due rules, a slice of a batch at a time."""
    by_kind = {rule.kind: rule for rule in rules}

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("blob", pa.binary()), ("kind", pa.string()), ("version", pa.int32()),
                            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for part in text_slices(batches, 2, 1 << 22):
            rows = [{"blob": blob, "kind": kind, "version": by_kind[kind].version,
                     "spans": [{"start": start, "end": end} for start, end in by_kind[kind].spans(text)]}
                    for blob, kinds, text in zip(*(c.to_pylist() for c in part.columns), strict=True)
                    for kind in kinds]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return scan_batches


def _secrets(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per blob that holds secrets by the current rules."""
    places = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    place = F.array_position(places, F.struct("kind", "version")).cast("int")
    spans = F.transform("spans", lambda s: F.struct(s.start.alias("start"), F.col("place"), s.end.alias("end"),
                                                    F.col("kind")))
    # At most one row per rule and blob comes together here.
    return (ledger.where(F.size("spans") > 0).withColumn("place", place).where("place > 0")
            .dropDuplicates(["blob", "kind"])
            .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list(spans))).alias("secrets")))


def spelled(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(secrets: Column, kind: str) -> Column:
    """How many of the secrets are of one kind."""
    return F.size(F.filter(secrets, lambda s: s.kind == kind)).cast("long")
