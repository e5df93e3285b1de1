"""Exact BM25 top-k search over shards of an inverted index.

Every partition of the documents indexes its own texts: for each word the texts
that hold it and their weights. Word frequencies over the whole corpus are counted
first, so all shards score alike and their best merge exactly.

A search first goes through a fixed share of the documents. The k-th best score
found there is the query's bar: no text below it can be among the k best of all, so
the shards return only texts that reach it. A shard scores many queries at once in
single precision, words that many of them share by a matrix product and the others by
their lists, and scores in full precision only what may pass. Like queries stand
together, so that they share more words. Queries are handled in blocks of fixed size,
each a bounded table sent to all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from threadscope.llm.text_arrays import runs, spread, text_slices, word_hashes

K1, B = 1.2, 0.75
BLOCK_QUERIES = 16_384
SHARD_BYTES = 1 << 24
# One document in so many is searched first, to find the bars.
_FIRST_SHARE = 16
_FIRST_TEXTS = 1 << 11
# Adding one list entry takes as long as so many cells of a matrix product, and
# laying out a row of the matrix as long as its product with so many queries.
_ENTRY_COST = 300
_ROW_COST = 16
_COMMON_WORDS = 1 << 11
_CELLS = 1 << 21
# Lists are added in pieces that stay in a processor's cache.
_PIECE = 1 << 16
# Queries are ordered by so many of their words, down to groups of this size.
_ORDER_WORDS = 1 << 9
_ALIKE = 1 << 8
# Sums of so many single-precision weights are right to four parts in ten thousand.
_ROUGH = 1 - 4e-4
_SLICE = 1 << 16
_NAME = np.uint64((1 << 48) - 1)


def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of every text: the text's position, the word's 48-bit name,
    how often it occurs; and the number of words of each text."""
    words, first = word_hashes(column)
    count = np.diff(first)
    owner = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    keys = np.sort(owner << np.uint64(48) | words & _NAME)
    at, times = runs(keys)
    return (keys[at] >> np.uint64(48)).astype(np.int64), keys[at] & _NAME, times, count


def _pieces(cost: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of items that cost at most so much together, or of one item. ``cost``
    holds the sum before each item, and the whole sum."""
    start = 0
    while start < len(cost) - 1:
        stop = max(start + 1, int(np.searchsorted(cost, cost[start] + most, "right")) - 1)
        yield start, stop
        start = stop


@dataclass
class Queries:
    """A block of queries: ``first[i]`` is where query ``i``'s words start in
    ``word``, which points into the sorted ``names`` with their ``idf``. A text
    that scores less than ``bar`` is no result."""

    ids: np.ndarray
    first: np.ndarray
    word: np.ndarray
    names: np.ndarray
    idf: np.ndarray
    bar: np.ndarray


class Shard:
    """The inverted index of some texts, for the words of a block of queries."""

    def __init__(self, column: pa.Array, queries: Queries, mean_length: float):
        text, names, times, length = bags(column)
        place = np.minimum(np.searchsorted(queries.names, names), len(queries.names) - 1)
        asked = queries.names[place] == names
        text, place, times = text[asked], place[asked], times[asked]
        self.texts = len(column)
        weight = queries.idf[place] * times * (K1 + 1) / (
            times + K1 * (1 - B + B * length[text] / max(mean_length, 1e-9)))
        self._own_word, self._own_weight = place, weight
        self._own_starts = np.searchsorted(text, np.arange(self.texts + 1))
        self._asked = np.zeros(len(queries.names), bool)
        order = np.argsort(place, kind="stable")
        self.text, self.weight = text[order], weight[order]
        self.length = np.bincount(place, minlength=len(queries.names))
        self.starts = np.cumsum(self.length) - self.length

    def full_scores(self, words: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Scores over all words, always summed in the same order."""
        self._asked[words] = True
        scores = np.zeros(len(texts))
        for at, text in enumerate(texts.tolist()):
            part = slice(self._own_starts[text], self._own_starts[text + 1])
            scores[at] = np.add.reduceat(self._own_weight[part] * self._asked[self._own_word[part]], [0])[0]
        self._asked[words] = False
        return scores

    def rough_scores(self, words: np.ndarray, owner: np.ndarray, queries: int) -> np.ndarray:
        """Every text's score for each of some queries, in single precision."""
        entries = np.bincount(words, minlength=len(self.length)) * self.length
        common = np.flatnonzero(entries * _ENTRY_COST > self.texts * (queries + _ROW_COST))
        common = common[np.argsort(-entries[common], kind="stable")[:_COMMON_WORDS]]
        length = self.length[common]
        at = spread(self.starts[common], length)
        matrix = np.zeros((len(common), self.texts), np.float32)
        matrix[np.repeat(np.arange(len(common)), length), self.text[at]] = self.weight[at]
        row = np.full(len(self.length), -1, np.int32)
        row[common] = np.arange(len(common))
        row = row[words]
        asked = np.zeros((queries, len(common)), np.float32)
        asked[owner[row >= 0], row[row >= 0]] = 1
        scores = asked @ matrix

        listed = (row < 0) & (self.length[words] > 0)
        words, owner = words[listed], owner[listed]
        length, first = self.length[words], np.searchsorted(owner, np.arange(queries + 1))
        cost = np.append(0, np.cumsum(length))[first] + np.arange(queries + 1) * self.texts
        for start, stop in _pieces(cost, _PIECE):
            part = slice(first[start], first[stop])
            at = spread(self.starts[words[part]], length[part])
            cells = self.text[at] + np.repeat((owner[part] - start) * self.texts, length[part])
            scores[start:stop] += np.bincount(cells, self.weight[at], (stop - start) * self.texts).reshape(-1, self.texts)
        return scores

    def search(self, queries: Queries, k: int, own: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its ``k`` best texts, and any that may equal them, with their
        scores. Texts below the query's bar and its ``own`` ones are left out."""
        cost = queries.first + np.arange(len(queries.first)) * self.texts
        for start, stop in _pieces(cost, _CELLS):
            first = queries.first[start:stop + 1]
            owner = np.repeat(np.arange(stop - start), np.diff(first))
            scores = self.rough_scores(queries.word[first[0]:first[-1]], owner, stop - start)
            for at in range(start, stop):
                if len(own[at]):
                    scores[at - start, own[at]] = 0
            bar = (queries.bar[start:stop] * _ROUGH).astype(np.float32)
            passed = scores > bar[:, None]
            for at in np.flatnonzero(np.count_nonzero(passed, axis=1) > k):
                passed[at] &= scores[at] > np.partition(scores[at], -k)[-k] * _ROUGH
            found, text = np.divmod(np.flatnonzero(passed), self.texts)
            for at, times in zip(*runs(found), strict=True):
                query = start + int(found[at])
                texts = text[at:at + times]
                yield query, texts, self.full_scores(queries.word[queries.first[query]:queries.first[query + 1]], texts)


def _alike(first: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The queries' positions, like ones together: they are halved again and again
    along the direction in which their most frequent words differ most."""
    count = np.bincount(word, minlength=1)
    frequent = np.argsort(-count, kind="stable")[:_ORDER_WORDS]
    column = np.full(len(count), -1)
    column[frequent] = np.arange(len(frequent))
    column, owner = column[word], np.repeat(np.arange(len(first) - 1), np.diff(first))
    held = np.zeros((len(first) - 1, len(frequent)), np.float32)
    held[owner[column >= 0], column[column >= 0]] = 1
    parts = [np.arange(len(held))]
    while len(parts[-1]) > _ALIKE:
        halves = []
        for part in parts:
            apart = held[part] - held[part].mean(0)
            axis = apart[np.argmax((apart ** 2).sum(1))]
            for _ in range(8):
                axis = (apart @ axis) @ apart
                axis /= max(np.linalg.norm(axis), 1e-9)
            order = part[np.argsort(apart @ axis, kind="stable")]
            halves += [order[:len(order) // 2], order[len(order) // 2:]]
        parts = halves
    return np.concatenate(parts)


def _weigh(documents: DataFrame, rows: pa.Table) -> tuple[Queries, int, float]:
    """A block of queries with word weights from the whole corpus, the number of all
    texts and their mean length."""
    owner, names, _, _ = bags(rows["text"])
    distinct, word = np.unique(names, return_inverse=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, length = np.zeros(len(distinct) + 1, np.int64), 0, 0
        for batch in text_slices(batches, 0, SHARD_BYTES):
            _, found, _, count = bags(batch.column(0))
            place = np.searchsorted(distinct, found)
            place[place == len(distinct)] = 0
            if len(distinct):
                held += np.bincount(np.where(distinct[place] == found, place, len(distinct)), minlength=len(held))
            texts, length = texts + len(count), length + int(count.sum())
        parts = range(0, len(distinct), _SLICE)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *parts], pa.int64()), pa.array([texts] + [0] * len(parts), pa.int64()),
             pa.array([length] + [0] * len(parts), pa.int64()),
             pa.array([b"", *(held[p:min(p + _SLICE, len(distinct))].tobytes() for p in parts)], pa.binary())],
            ["part", "texts", "length", "held"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(h, np.int64) for h in group["held"].to_pylist())
        return pa.table({"part": group["part"][:1], "texts": [sum(group["texts"].to_pylist())],
                         "length": [sum(group["length"].to_pylist())], "held": [np.asarray(total).tobytes()]})

    schema = "part long, texts long, length long, held binary"
    sums = sorted(documents.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect())
    texts, length = sums[0].texts, sums[0].length
    held = np.frombuffer(b"".join(bytes(r.held) for r in sums[1:]), np.int64)
    idf = np.log1p((texts - held + 0.5) / (held + 0.5))
    first = np.searchsorted(owner, np.arange(len(rows) + 1))
    order = _alike(first, word)
    size = np.diff(first)[order]
    word = word[spread(first[order], size)].astype(np.int32)
    asked = Queries(rows["doc_id"].to_numpy()[order], np.append(0, np.cumsum(size)), word, distinct, idf, np.zeros(len(rows)))
    return asked, texts, length / max(texts, 1)


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best documents; one found several times counts once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (found.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def _with_bars(documents: DataFrame, asked: Queries, texts: int, mean_length: float, k: int) -> Queries:
    """The queries with the k-th best score that each reaches in a share of the documents."""
    share = (documents.filter(F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(_FIRST_SHARE)) == 0)
             .repartition(1 + texts // (_FIRST_SHARE * _FIRST_TEXTS)))
    last = _best(_search_block(share, asked, mean_length, k), k).filter(F.col("rank") == k).select("query_id", "score").toArrow()
    bar, order = np.zeros(len(asked.ids)), np.argsort(asked.ids)
    bar[order[np.searchsorted(asked.ids, last["query_id"].to_numpy(), sorter=order)]] = last["score"].to_numpy()
    return replace(asked, bar=bar)


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that BM25 ranks highest for each query's whole text:
    ``query_id``, ``rank``, ``doc_id``, ``score``.

    Both inputs have ``doc_id`` and ``text``. A query's own id is no result, and
    neither is a text that shares no word with it. Rows without an id take no part;
    repeated ids count once. Ties go to the smaller id.
    """
    queries = queries.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null").dropDuplicates(["doc_id"])
    blocks = -(-queries.count() // BLOCK_QUERIES)
    found = None
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == block).toArrow()
        asked, texts, mean_length = _weigh(documents, rows)
        asked = _with_bars(documents, asked, texts, mean_length, k)
        part = _search_block(documents, asked, mean_length, k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = documents.sparkSession.createDataFrame([], "query_id long, doc_id long, score double")
    return _best(found, k).select("query_id", "rank", "doc_id", "score")


def _first_of_each(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` best documents. An id may stand in several rows: its best counts."""
    order = np.lexsort((-score, doc, query))
    query, doc, score = query[order], doc[order], score[order]
    best = np.append(True, (query[1:] != query[:-1]) | (doc[1:] != doc[:-1]))
    query, doc, score = query[best], doc[best], score[best]
    order = np.lexsort((doc, -score, query))
    starts, times = runs(query)
    order = order[np.arange(len(order)) - np.repeat(starts, times) < k]
    return query[order], doc[order], score[order]


def _search_block(documents: DataFrame, asked: Queries, mean_length: float, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, SHARD_BYTES):
            ids = batch.column(0).to_numpy()
            shard = Shard(batch.column(1), asked, mean_length)
            by_id = np.argsort(ids, kind="stable")
            low, high = (np.searchsorted(ids[by_id], asked.ids, side) for side in ("left", "right"))
            # So many rows hold at least k different ids.
            _, times = runs(ids[by_id])
            rows = min(k + len(ids) - len(times), k * int(times.max()))
            own = [by_id[a:b] for a, b in zip(low, high, strict=True)]
            found = list(shard.search(asked, rows, own))
            if found:
                query = np.repeat([at for at, _, _ in found], [len(texts) for _, texts, _ in found])
                text, score = (np.concatenate([f[part] for f in found]) for part in (1, 2))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in _first_of_each(asked.ids[query], ids[text], score, k)], ["query_id", "doc_id", "score"])

    return (documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
            .mapInArrow(run, "query_id long, doc_id long, score double"))
