"""Exact Jaccard self-join of documents on word shingles, as components.

Two documents link when their sets of five-word shingles are at least 75 %
alike. Links are found by T-occurrence search: a document's partners occur in
most of the inverted lists of its shingles, so lists are divided into short ones,
which are merged, and long ones, which are only probed for the documents that the
merge leaves.

Three exact reductions keep this from comparing everything with everything:

* a shingle that one document alone has counts against any link, so a document
  with too many of those is out after one count over all shingles;
* equal sets are one node, however many documents share them;
* a search skips documents already known to be in the component, so a large
  group of near copies costs little more than one pass over it.

Work moves through Spark as packed arrays, one row per batch of documents and
bucket of shingles. A batch sends each of its shingles once, so a passage that a
third of all documents share stays small in its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from threadscope.llm.components import connected_components
from threadscope.llm.text_arrays import mix, pack48, runs, spread, text_slices, unpack48, word_hashes
from threadscope.session import cut_lineage

WORDS = 5
PERCENT = 75
BLOCK_SETS = 16_384
SLICE_BYTES = 1 << 23
_VALUE = np.uint64((1 << 48) - 1)
_STEP = 0x9FB21C651E98DF25


def required_overlap(size: np.ndarray) -> np.ndarray:
    """The least overlap that a set of ``size`` has with any partner."""
    return -(-PERCENT * size // 100)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 48-bit shingle values of every text, one text after
    another, and the size of each set.

    A text with fewer than five words is one shingle; without words it has none.
    """
    words, first = word_hashes(column)
    count = np.diff(first)
    size = np.where(count >= WORDS, count - WORDS + 1, np.minimum(count, 1))
    start = spread(first[:-1], size)
    length = np.repeat(np.minimum(count, WORDS), size)
    values = np.zeros(len(start), np.uint64)
    for step in range(WORDS):
        here = words[np.minimum(start + step, max(len(words) - 1, 0))] if len(words) else values
        values = values * np.uint64(_STEP) + np.where(step < length, here, np.uint64(step))
    owner = np.repeat(np.arange(len(count), dtype=np.uint64), size)
    keys = np.sort(owner << np.uint64(48) | mix(values) >> np.uint64(16))
    keys = keys[runs(keys)[0]]
    return keys & _VALUE, np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(count))


def set_names(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number per set; equal sets have equal numbers."""
    sums = np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64))
    ends = np.cumsum(sizes)
    return mix((sums[ends] - sums[ends - sizes]) + sizes.astype(np.uint64)).view(np.int64)


def document_sets(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``node``, the name of
    its shingle set."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, SLICE_BYTES):
            values, sizes = shingle_sets(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(set_names(values, sizes))],
                ["doc_id", "n_shingles", "node"])

    return (documents.select(F.col(id_column).cast("long"), text_column)
            .mapInArrow(name, "doc_id long, n_shingles long, node long"))


# One row of the first exchange. Rows with a slot below the number of buckets
# carry shingles to be counted; others pass a batch's own lists through.
_SENT = ("slot long, batch long, once binary, once_per_text binary, often binary, often_count binary, "
         "nodes binary, sizes binary, known binary, known_per_text binary")
_NAMES = [part.split()[0] for part in _SENT.split(", ")]


def _send(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, 0, SLICE_BYTES)):
            values, sizes = shingle_sets(batch.column(0))
            nodes = set_names(values, sizes)
            keep = np.zeros(len(sizes), bool)
            keep[np.unique(nodes, return_index=True)[1]] = True
            keep &= sizes > 0
            if not keep.any():
                continue
            values = values[np.repeat(keep, sizes)]
            nodes, sizes = nodes[keep], sizes[keep]
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(values, kind="stable")
            at, length = runs(values[order])
            many = np.zeros(len(values), bool)
            many[order] = np.repeat(length > 1, length)
            often, often_count = values[order][at[length > 1]], length[length > 1]
            name = part << 32 | number
            texts = len(sizes)

            def per_text(rows: np.ndarray, texts: int = texts) -> bytes:
                return np.bincount(rows, minlength=texts).astype("<u4").tobytes()

            rows = [(buckets + name, name, None, None, None, None, nodes.tobytes(), sizes.astype("<i8").tobytes(),
                     pack48(values[many]), per_text(owner[many]))]
            single, holder = values[~many], owner[~many]
            bucket, often_bucket = single % np.uint64(buckets), often % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            often_order = np.argsort(often_bucket, kind="stable")
            often_cuts = np.searchsorted(often_bucket[often_order], np.arange(buckets + 1, dtype=np.uint64))
            for slot in range(buckets):
                mine = order[cuts[slot]:cuts[slot + 1]]
                more = often_order[often_cuts[slot]:often_cuts[slot + 1]]
                if len(mine) or len(more):
                    rows.append((slot, name, pack48(single[mine]), per_text(holder[mine]), pack48(often[more]),
                                 often_count[more].astype("<u4").tobytes(), None, None, None, None))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if i < 2 else pa.binary()) for i, c in enumerate(columns)], _NAMES)

    return send


def _count(buckets: int):
    """Count a bucket's shingles over all batches and answer each batch with
    those that more than one set has."""
    def count(rows: pa.Table) -> pa.Table:
        if rows["slot"][0].as_py() >= buckets:
            return rows
        once, often = rows["once"].to_pylist(), rows["often"].to_pylist()
        values = np.concatenate([unpack48(once), unpack48(often)])
        weight = np.concatenate([np.ones(sum(map(len, once)) // 6, np.int64),
                                 np.frombuffer(b"".join(rows["often_count"].to_pylist()), "<u4")])
        order = np.argsort(values, kind="stable")
        at, length = runs(values[order])
        total = np.empty(len(values), np.int64)
        total[order] = np.repeat(np.add.reduceat(weight[order], at), length)
        out, start, often_start = [], 0, sum(map(len, once)) // 6
        for a, b, per_text in zip(once, often, rows["once_per_text"].to_pylist(), strict=True):
            end, often_end = start + len(a) // 6, often_start + len(b) // 6
            shared = total[start:end] > 1
            held = np.frombuffer(per_text, "<u4")
            owner = np.repeat(np.arange(len(held)), held)[shared]
            out.append((pack48(values[start:end][shared]),
                        np.bincount(owner, minlength=len(held)).astype("<u4").tobytes(),
                        total[start:end][shared].astype("<u4").tobytes(),
                        total[often_start:often_end].astype("<u4").tobytes()))
            start, often_start = end, often_end
        shared, per_text, totals, often_totals = (pa.array(c, pa.binary()) for c in zip(*out, strict=True))
        # ``known`` and ``sizes`` are free in these rows: they carry the totals.
        return pa.table([rows["slot"], rows["batch"], shared, per_text, rows["often"], often_totals,
                         pa.nulls(len(rows), pa.binary()), totals,
                         pa.nulls(len(rows), pa.binary()), pa.nulls(len(rows), pa.binary())], names=_NAMES)

    return count


def _gather(buckets: int):
    """Put a batch's sets together again, without shingles that nobody shares,
    and keep those that may still reach the required overlap."""
    def gather(rows: pa.Table) -> pa.Table:
        slots = rows["slot"].to_numpy()
        own = int(np.flatnonzero(slots >= buckets)[0])
        answers = rows.filter(pa.array(slots < buckets))
        nodes = np.frombuffer(rows["nodes"][own].as_py(), np.int64)
        sizes = np.frombuffer(rows["sizes"][own].as_py(), "<i8")
        often = unpack48(answers["often"].to_pylist())
        often_total = np.frombuffer(b"".join(answers["often_count"].to_pylist()), "<u4")
        order = np.argsort(often)
        known = unpack48([rows["known"][own].as_py()])
        known_total = often_total[order][np.searchsorted(often[order], known)] if len(known) else often_total[:0]
        texts = np.arange(len(nodes))
        owner = [np.repeat(texts, np.frombuffer(rows["known_per_text"][own].as_py(), "<u4"))]
        owner += [np.repeat(texts, np.frombuffer(p, "<u4")) for p in answers["once_per_text"].to_pylist()]
        owner = np.concatenate(owner)
        values = np.concatenate([known, unpack48(answers["once"].to_pylist())])
        total = np.concatenate([known_total, np.frombuffer(b"".join(answers["sizes"].to_pylist()), "<u4")])
        shared = np.bincount(owner, minlength=len(nodes))
        alive = (shared >= required_overlap(sizes))
        mine = alive[owner]
        owner, values, total = owner[mine], values[mine], total[mine]
        order = np.lexsort((values, total, owner))  # rare shingles first
        packed = pack48(values[order])
        ends = 6 * np.cumsum(shared[alive])
        return pa.table({"node": nodes[alive], "size": sizes[alive],
                         "shingles": pa.array([packed[e - 6 * n:e] for e, n in
                                               zip(ends.tolist(), shared[alive].tolist(), strict=True)], pa.binary())})

    return gather


def candidate_sets(documents: DataFrame, text_column: str) -> DataFrame:
    """The distinct shingle sets that may have a partner: ``node``, ``size`` and
    ``shingles``, the packed values that other sets share, rarest first."""
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (documents.select(text_column).mapInArrow(_send(buckets), _SENT)
            .groupBy("slot").applyInArrow(_count(buckets), _SENT)
            .groupBy("batch").applyInArrow(_gather(buckets), "node long, size long, shingles binary")
            .groupBy("node").agg(F.first("size").alias("size"), F.first("shingles").alias("shingles")))


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Link all nodes of a key to its smallest node. Returns the keys, their
    smallest nodes, and the distinct links."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    at, length = runs(keys)
    least = np.repeat(nodes[at], length)
    links = np.unique(np.stack([nodes, least], 1)[nodes != least], axis=0)
    return keys[at], nodes[at], links[:, 0], links[:, 1]


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """Groups of sets outside of which no set has a partner: ``node``, ``root``.

    Partners share one of the rarest shingles that a set can do without: those
    beyond the required overlap, and one more. Connecting all sets of such a
    shingle gives groups that may be too large but never too small.
    """
    buckets = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "slot long, keys binary, a binary, b binary"

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch in batches:
            nodes, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            packed = batch.column(2).to_pylist()
            held = np.fromiter((len(p) // 6 for p in packed), np.int64, len(packed))
            count = held - required_overlap(sizes) + 1
            keys = unpack48([p[:6 * n] for p, n in zip(packed, count.tolist(), strict=True)])
            keys, least, a, b = _stars(keys, np.repeat(nodes, count))
            rows = [(buckets + part, None, a.tobytes(), b.tobytes())]
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            for slot in np.unique(bucket).tolist():
                mine = bucket == slot
                rows.append((slot, pack48(keys[mine]), least[mine].tobytes(), None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(zip(*rows, strict=True))],
                ["slot", "keys", "a", "b"])

    def meet(rows: pa.Table) -> pa.Table:
        a = np.frombuffer(b"".join(rows["a"].to_pylist()), np.int64)
        if rows["slot"][0].as_py() >= buckets:
            return pa.table({"a": a, "b": np.frombuffer(b"".join(rows["b"].to_pylist()), np.int64)})
        _, _, a, b = _stars(unpack48(rows["keys"].to_pylist()), a)
        return pa.table({"a": a, "b": b})

    links = sets.select("node", "size", "shingles").mapInArrow(local, schema)
    return connected_components(links.groupBy("slot").applyInArrow(meet, "a long, b long"))


class OverlapSearch:
    """Inverted lists over the shingle sets of one task."""

    def __init__(self, sizes: np.ndarray, values: np.ndarray, owner: np.ndarray):
        self._sizes = sizes
        self._count = len(sizes)
        self._names, lists = np.unique(values, return_inverse=True)
        starts = np.searchsorted(owner, np.arange(self._count + 1))
        self._lists = [lists[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
        self._postings = np.sort(lists * self._count + owner)
        self._open = np.ones(self._count, bool)
        self._indexed = self._left = self._count
        self._cut()

    def _cut(self) -> None:
        self._starts = np.searchsorted(self._postings, np.arange(len(self._names) + 1) * self._count)

    def remove(self, found: np.ndarray) -> None:
        """Leave sets out of later searches; lists shrink once half are gone."""
        self._open[found] = False
        self._left -= len(found)
        if self._left < self._indexed // 2:
            self._postings = self._postings[self._open[self._postings % self._count]]
            self._indexed = self._left
            self._cut()

    def partners(self, query: int) -> np.ndarray:
        """All sets not yet removed that are similar enough to ``query``."""
        lists = self._lists[query]
        length = self._starts[lists + 1] - self._starts[lists]
        order = np.argsort(length, kind="stable")
        lists, length = lists[order], length[order]
        least = int(required_overlap(self._sizes[query]))
        # The longest lists are probed, not merged; a partner must then occur
        # in the others as often as the required overlap exceeds their number.
        probed = min(least - 1, int(least / (0.0085 * np.log2(max(int(length[-1]), 1) + 1) + 1)))
        merged = len(lists) - probed
        owners = self._postings[spread(self._starts[lists[:merged]], length[:merged])] % self._count
        owners = np.sort(owners[self._open[owners]])
        at, times = runs(owners)
        keep = times >= least - probed
        found, overlap = owners[at[keep]], times[keep]
        fits = PERCENT * np.maximum(self._sizes[found], self._sizes[query]) <= 100 * np.minimum(
            self._sizes[found], self._sizes[query])
        found, overlap = found[fits], overlap[fits]
        if len(found) and probed:
            for first in range(0, len(found), 4096):
                some = found[first:first + 4096]
                wanted = lists[merged:, None] * self._count + some
                place = np.minimum(np.searchsorted(self._postings, wanted), len(self._postings) - 1)
                overlap[first:first + 4096] += (self._postings[place] == wanted).sum(0)
        union = self._sizes[found] + self._sizes[query] - overlap
        return found[100 * overlap >= PERCENT * union]


def link_sets(rows: pa.Table) -> pa.Table:
    """Link every set of a task to the first set of its component."""
    nodes, sizes = rows["node"].to_numpy(), rows["size"].to_numpy()
    packed = rows["shingles"].to_pylist()
    owner = np.repeat(np.arange(len(nodes)), [len(p) // 6 for p in packed])
    search = OverlapSearch(sizes, unpack48(packed), owner)
    root = np.full(len(nodes), -1)
    for first in range(len(nodes)):
        if root[first] >= 0:
            continue
        root[first] = first
        search.remove(np.array([first]))
        waiting = [first]
        while waiting:
            found = search.partners(waiting.pop())
            root[found] = first
            search.remove(found)
            waiting += found.tolist()
    linked = root != np.arange(len(nodes))
    return pa.table({"a": nodes[linked], "b": nodes[root[linked]]})


def similar_components(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links reach.

    Documents without words link with nothing. Equal texts link with each other.
    Rows without an id keep their component's smallest id.
    """
    sets = cut_lineage(candidate_sets(documents, text_column))
    groups = cut_lineage(neighbourhoods(sets))
    sizes = groups.groupBy("root").agg(F.count("*").alias("members"))
    tasks = -(-groups.count() // BLOCK_SETS) * 4 or 1
    # A group beyond one block is searched block against block.
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.col("root").alias("task"), F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("root"), F.lit(tasks)).alias("task"), F.lit(-1).alias("i"),
                             F.lit(-1).alias("j")))
    links = (sets.join(groups, "node").join(sizes, "root")
             .select("node", "size", "shingles", F.inline(F.when(blocks == 1, alone).otherwise(meetings)))
             .groupBy("task", "i", "j").applyInArrow(link_sets, "a long, b long"))
    roots = cut_lineage(connected_components(links))

    members = cut_lineage(document_sets(documents, id_column, text_column))
    worded = members.filter("n_shingles > 0")
    firsts = (worded.groupBy("node").agg(F.min("doc_id").alias("first"))
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    named = firsts.join(least, "root").select("node", "component_id")
    return (worded.join(named, "node").select("doc_id", "n_shingles", "component_id")
            .union(members.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id"))))
