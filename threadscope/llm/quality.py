"""Document quality by hierarchical empirical Bayes.

A small classifier reads each text and gives evidence. Sites give context: a
host's share of good documents is estimated from the evidence of its documents,
and a section's share within its host likewise. Both are shrunk toward the level
above, the less they hold the more, so a site with three pages stays near the
global share while a large one speaks for itself. A document's score joins its
own evidence with its section's share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from threadscope.llm.text_arrays import text_bytes, text_slices, word_hashes
from threadscope.session import cut_lineage

SAMPLE = 20_000
KEEP = 0.5
_FEATURES = 9
# A prior worth this many documents leaves a group no say of its own.
_FIRM = 1e9


def _share_table(characters: str) -> np.ndarray:
    table = np.zeros(256)
    table[list(characters.encode("latin-1"))] = 1
    return table


_SIGNS = _share_table("#$%&*+/<=>@[\\]^_`{|}~")
_SHOUTS = _share_table("!?")
_DIGITS = _share_table("0123456789")
_CAPITALS = _share_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_STOPS = _share_table(".,;:")


def features(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: how much of it is signs, shouting, digits,
    capitals and stops, how long its words are, how much it repeats itself,
    and its length. All read the whole text; a null text counts as empty."""
    table = pa.RecordBatch.from_arrays([column], ["text"])
    parts = [_measure(part.column(0)) for part in text_slices(iter([table]), 0, 1 << 21)]
    return np.concatenate(parts) if parts else np.empty((0, _FEATURES))


def _measure(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    words, first = word_hashes(column)
    size = np.maximum(np.diff(offsets), 1)
    count = np.diff(first)
    some = np.maximum(count, 1)

    def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sums = np.append(0.0, np.cumsum(values))
        return np.diff(sums[starts])

    out = np.empty((len(column), _FEATURES))
    histogram_of = (_SIGNS, _SHOUTS, _DIGITS, _CAPITALS, _STOPS)
    for at, table in enumerate(histogram_of):
        out[:, at] = per_text(table[data], offsets) / some
    out[:, 5] = size / some
    again = np.zeros(len(words))
    for step in (1, 2):
        again[step:] = np.maximum(again[step:], words[step:] == words[:-step])
    out[:, 6] = per_text(again, first) / some
    owner = np.repeat(np.arange(len(column), dtype=np.uint64), count)
    keys = np.sort(owner << np.uint64(40) | words >> np.uint64(24))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    out[:, 7] = per_text(new, first) / some
    out[:, 8] = np.log1p(count)
    return np.log1p(np.maximum(out, 0) * 10)


@dataclass
class Classifier:
    """Logistic regression over ``features``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    share: float

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> Classifier:
        """Newton steps on labelled feature rows. With one class only, every
        text gets that class's share."""
        share = float((good.sum() + 1) / (len(good) + 2))
        if not len(rows) or good.min() == good.max():
            return cls(np.zeros(_FEATURES), np.ones(_FEATURES),
                       np.append(np.zeros(2 * _FEATURES), np.log(share / (1 - share))), share)
        mean, scale = rows.mean(0), rows.std(0) + 1e-9
        model = cls(mean, scale, np.zeros(2 * _FEATURES + 1), share)
        inputs = model._inputs(rows)
        keep = np.append(np.full(2 * _FEATURES, ridge), 1e-6)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(inputs @ model.weights, -30, 30)))
            slope = inputs.T @ (good - p) - keep * model.weights
            bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(keep)
            step = np.linalg.solve(bend, slope)
            model.weights = model.weights + step
            if np.abs(step).max() < 1e-6:
                break
        return model

    def _inputs(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.hstack([z, z * z, np.ones((len(z), 1))])

    def evidence(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each text is good, kept off 0 and 1."""
        return np.clip(1 / (1 + np.exp(-np.clip(self._inputs(rows) @ self.weights, -30, 30))), 1e-6, 1 - 1e-6)


def train_classifier(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Fit on at most ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without
    either are passed over.
    """
    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        return pa.array(list(features(column)), pa.list_(pa.float64()))

    picked = (labels.select("doc_id", "quality").dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    # At most ``sample`` pairs of numbers.
    rows = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select(measure("text").alias("row"), "quality").toArrow())
    # A document id may label several rows; the order of rows must not matter.
    table = np.array([[*r, q] for r, q in zip(rows["row"].to_pylist(), rows["quality"].to_pylist(), strict=True)])
    table = table.reshape(-1, _FEATURES + 1)
    table = table[np.lexsort(table.T)]
    return Classifier.fit(table[:, :-1], table[:, -1])


def _strength(groups: DataFrame, prior: str) -> float:
    """How many documents a prior is worth to the groups below it.

    Method of moments for a beta-binomial: the more the groups' shares differ
    beyond chance, the less the prior counts. One aggregated row.
    """
    row = groups.agg(F.count("*").alias("k"), F.sum("n").alias("n"),
                     F.sum(F.col("n") * (F.col("share") - F.col(prior)) ** 2).alias("spread"),
                     F.avg(F.col(prior) * (1 - F.col(prior))).alias("chance")).first()
    if not row.n or row.n <= row.k or not row.chance:
        return _FIRM
    alike = (row.spread - row.k * row.chance) / (row.chance * (row.n - row.k))
    return min(1 / alike - 1, _FIRM) if 0 < alike < 1 else (_FIRM if alike <= 0 else 0.0)


def site_shares(scored: DataFrame, host: str, section: str, evidence: str) -> DataFrame:
    """Shrunk shares of good documents: one row per (host, section) with
    ``host_share`` and ``section_share``.

    Groups are summed before they are shuffled, so one host may hold any share
    of the rows. Null hosts and sections are groups of their own.
    """
    sections = cut_lineage(scored.groupBy(F.col(host).alias("host"), F.col(section).alias("section"))
                           .agg(F.count("*").alias("n"), F.avg(evidence).alias("share")))
    whole = sections.agg((F.sum(F.col("n") * F.col("share")) / F.sum("n")).alias("share")).first().share
    hosts = (sections.groupBy("host")
             .agg((F.sum(F.col("n") * F.col("share")) / F.sum("n")).alias("share"), F.sum("n").alias("n"))
             .withColumn("prior", F.lit(whole).cast("double")))
    weight = _strength(hosts, "prior")
    hosts = hosts.select("host", ((F.col("n") * F.col("share") + weight * F.col("prior"))
                                  / (F.col("n") + weight)).alias("host_share"))
    inside = sections.join(hosts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of"))).drop("of")
    weight = _strength(inside, "host_share")
    return inside.select("host", "section", "host_share",
                         ((F.col("n") * F.col("share") + weight * F.col("host_share"))
                          / (F.col("n") + weight)).alias("section_share"))


def score_quality(documents: DataFrame, classifier: Classifier, text: str = "text",
                  host: str = "source", section: str = "lang") -> DataFrame:
    """All rows and columns of ``documents`` plus a struct ``site_quality``:
    ``evidence`` (the text alone), ``host_share``, ``section_share`` and
    ``score``, the probability that the document is good (all 0 to 1).

    A null text counts as an empty one; null hosts and sections are sites of their
    own, and repeated rows count as often as they stand. A column named
    ``site_quality`` is replaced.
    """
    @F.arrow_udf("double")
    def read(column: pa.Array) -> pa.Array:
        return pa.array(classifier.evidence(features(column)), pa.float64())

    # As a nondeterministic one, the function is not called again by whoever filters on the score.
    rows = documents.drop("site_quality").select(
        F.struct("*").alias("row"), F.struct(F.col(host).alias("host"), F.col(section).alias("section")).alias("site"),
        read.asNondeterministic()(text).alias("evidence"))
    # Written, so that its size is known: while it is small, no text is shuffled to meet it.
    shares = cut_lineage(site_shares(rows.select("site.*", "evidence"), "host", "section", "evidence")
                         .select(F.struct("host", "section").alias("site"), "host_share", "section_share"))
    evidence, share = F.col("evidence"), F.col("section_share")

    def odds(p: Column) -> Column:
        return p / (1 - p)

    # The classifier's odds hold the labelled rows' share; the section's share
    # takes its place.
    joint = odds(evidence) * odds(F.greatest(F.least(share, F.lit(1 - 1e-6)), F.lit(1e-6))) / (
        classifier.share / (1 - classifier.share))
    return rows.join(shares, "site", "left").select("row.*", F.struct(
        evidence.alias("evidence"), "host_share", share.alias("section_share"),
        (joint / (1 + joint)).alias("score")).alias("site_quality"))
