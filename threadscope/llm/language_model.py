"""Language-model scoring with a hierarchical Pitman-Yor process.

Words are customers in Chinese restaurants. Every word met in training has a
restaurant for the words that follow it, and so has the end of a text for the
words that open one. Whenever a restaurant opens a table, its dish is ordered from
the parent that all share, so a word seen after one context becomes likelier after
every other. Which customers share tables is sampled by Gibbs sweeps, and
predictive probabilities are averaged over the kept samples.

Pairs of a word and its context are dealt into slots by the word, those of common
words by both, so that no slot holds a large share. The restaurants' totals are a
table of their own, dealt by context: in every sweep the slots send what they add
to each restaurant and get its totals back. Slots follow the number of tokens. A pair met once always has one table,
so sweeps carry only the others. To score, the words of a batch travel to their
slots as packed arrays; those that never followed their context in training go on,
many texts' together, to the slot that knows the context's restaurant.

What is only needed while learning is removed once the next table is written, and
the largest shuffles go in parts, so the disk holds little more than the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from threadscope.llm.text_arrays import mix, pack48, runs, text_slices, unpack48, word_hashes
from threadscope.session import cut_lineage, workspace
from threadscope.sources.sinks import discard

# Words that make up one in so many tokens are common: every slot knows their totals.
COMMON = 1 << 14
BURN_IN, SAMPLES = 1, 2
STRENGTH = 1.0
# So many customers of a dish are seated one by one, the others in groups.
ONE_BY_ONE = 1 << 11
_END_OF_TEXT = np.uint64(0xE0D0F7E87)
SLICE_BYTES = 1 << 22
# The largest shuffles go in so many parts, each removed before the next.
PARTS = 4
# A slot holds the pairs of about so many tokens; restaurants are in a fourth as many.
SLOT_TOKENS = 1 << 20
PLACE_SHARE = 4
# Words that wait for their restaurant are sent on when so many have gathered.
OPEN_TOKENS = 1 << 20
# A slot looks up the words of many texts at once, about so many.
ANSWER_TOKENS = 1 << 17
_INDEX = np.uint64((1 << 48) - 1)

# All packed arrays travel in rows of one form; ``kind`` says what they hold.
PARCEL = "slot long, source long, kind int, a binary, b binary, c binary, d binary, e binary"
_PAIRS, _BUSY, _PLACES, _TOLD, _ASKED, _REPLY, _WORDS, _TEXTS, _SUMS, _OPEN = range(10)


def _parcels(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of slot, source, kind and up to five arrays or byte strings."""
    columns = [c.split() for c in PARCEL.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    packed = [[*row[:3], *(x if isinstance(x, bytes) else x.tobytes() for x in row[3:]),
               *[None] * (len(columns) - len(row))] for row in rows]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in packed], kinds[k]) for i, (_, k) in enumerate(columns)],
                                      [n for n, _ in columns])


def _parcel_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_batches([_parcels(rows)])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """48-bit names of every text's words plus one end, and each text's first."""
    words, first = word_hashes(column)
    return (np.insert(words & _INDEX, first[1:], _END_OF_TEXT),
            first + np.arange(len(first)))


def contexts_of(names: np.ndarray) -> np.ndarray:
    """The word before each token; a text's first word follows an end."""
    return np.append(_END_OF_TEXT, names)[:len(names)]


def pair_keys(names: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """One 64-bit key for each word in its context."""
    return mix(names * np.uint64(0x9E3779B97F4A7C15) + contexts)


class Places:
    """Places of values in a sorted array of hashes, for many searches in it.

    The values are hashes of so many ``bits``, hence spread evenly: their first bits
    lead to the place or to one shortly before it.
    """

    def __init__(self, held: np.ndarray, bits: int = 48):
        self.held = held
        first = min(len(held).bit_length(), bits)
        self.shift = np.uint64(bits - first)
        before = np.bincount((held >> self.shift).astype(np.int64) + 1, minlength=(1 << first) + 1)
        self.starts = np.cumsum(before, dtype=np.int32 if len(held) < 1 << 31 else np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each wanted value is, and whether it is there."""
        held = self.held
        if not len(held):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(self.starts[(wanted >> self.shift).astype(np.int64)], len(held) - 1).astype(np.int64)
        short = np.flatnonzero(held[at] < wanted)
        while len(short):
            at[short] += 1
            short = short[at[short] < len(held)]
            short = short[held[at[short]] < wanted[short]]
        np.minimum(at, len(held) - 1, out=at)
        return at, held[at] == wanted


def _find(held: np.ndarray, wanted: np.ndarray, bits: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in a sorted array of hashes, and whether it is there."""
    return Places(held, bits).find(wanted)


def _add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sums of each row of ``values`` over them."""
    order = np.argsort(keys)
    at, _ = runs(keys[order])
    return keys[order][at], np.add.reduceat(values[:, order], at, 1) if len(at) else values[:, :0]


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as the steps between them, all first bytes together and so on:
    steps are small, so their highest bytes are zeros and compress to nothing."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_sorted(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _keep(rows: DataFrame, path: str | None = None) -> DataFrame:
    """The rows, written and read back. Arrays of many megabytes are compressed as a
    stream: Snappy would hold each one whole, twice, outside the heap."""
    return cut_lineage(rows, path, "zstd")


def _in_parts(run: Callable[[int], DataFrame]) -> DataFrame:
    """All rows of ``run(0)`` to ``run(PARTS - 1)``, written one after another."""
    return reduce(DataFrame.unionByName, [_keep(run(part)) for part in range(PARTS)])


def _by_slot(slots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the items of each slot that has any."""
    slots = slots.astype(np.uint16 if len(slots) and slots.max() < 1 << 16 else np.int64)
    order = np.argsort(slots, kind="stable")
    at, length = runs(slots[order])
    for start, n in zip(at.tolist(), length.tolist(), strict=True):
        yield int(slots[order[start]]), order[start:start + n]


@dataclass
class Deal:
    """How pairs are dealt into slots: by word, those of ``common`` words by both.
    Restaurants are dealt by context."""

    slots: int
    common: np.ndarray

    def pairs(self, names: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        spread = _find(self.common, names)[1]
        return np.where(spread, pair_keys(names, contexts), names) % np.uint64(self.slots)

    def contexts(self, names: np.ndarray) -> np.ndarray:
        return names % np.uint64(-(-self.slots // PLACE_SHARE))


def deal_for(texts: DataFrame, share: int) -> Deal:
    """Slots for the pairs of ``texts``, by their number of tokens. Words are common
    that make up about one in ``share`` tokens or more.

    Batches report only the words that are common in them. Which words are found
    decides where pairs are kept, not what is learned.
    """
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0, SLICE_BYTES):
            names, _ = tokens(batch.column(0))
            total, names = len(names), np.sort(names)
            at, length = runs(names)
            kept = length * share >= total
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(names[at[kept]].astype(np.int64), -1)), pa.array(np.append(length[kept], total))],
                ["word", "n"])

    found = texts.mapInArrow(frequent, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = cut_lineage(found)
    total = found.filter("word = -1").agg(F.sum("n").alias("n")).first().n or 0
    rows = found.filter((F.col("n") * share >= total) & (F.col("word") >= 0)).collect()
    return Deal(1 + total // SLOT_TOKENS, np.sort(np.array([r.word for r in rows], np.uint64)))


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Number of tables after all customers of each dish left and came back.

    They enter one by one: the next of ``i`` seated at ``t`` tables opens a new
    one with odds ``pull`` to ``i - discount * t``. Where thousands sit already the
    odds hardly move, and a sixteenth as many enter at the same odds.
    """
    order = np.argsort(-customers, kind="stable")
    sizes, pull = customers[order], pull[order]
    tables = np.ones(len(sizes), np.int64)
    falling = -sizes
    seated, left = 1, int(np.searchsorted(falling, -1))
    while left:
        step = seated // 16 if seated >= ONE_BY_ONE else 1
        t = tables[:left]
        chance = pull[:left] / (pull[:left] + seated - discount * t)
        if step == 1:
            t += random.random(left) < chance
        else:
            t += random.binomial(np.minimum(step, sizes[:left] - seated), chance)
        seated += step
        left = int(np.searchsorted(falling, -seated))
    out = np.empty_like(tables)
    out[order] = tables
    return out


def pairs_in(column: pa.Array, deal: Deal) -> pa.RecordBatch:
    """How often every word follows every other in some texts, one row per slot."""
    words, rank = np.unique(tokens(column)[0], return_inverse=True)
    keys = rank << 32
    keys[:1] |= np.searchsorted(words, _END_OF_TEXT)
    keys[1:] |= rank[:-1]
    del rank
    keys.sort()
    at, n = runs(keys)
    keys = keys[at]
    names, contexts = words[keys >> 32], words[keys & 0xFFFFFFFF]
    return _parcels([(slot, 0, _PAIRS, pack48(names[m]), pack48(contexts[m]), n[m].astype("<u4"))
                     for slot, m in _by_slot(deal.pairs(names, contexts))])


def count_slices(batches: Iterator[pa.RecordBatch], deal: Deal) -> Iterator[pa.RecordBatch]:
    """``pairs_in`` each slice. Its arrays are gone before the next is cut into words."""
    for batch in text_slices(batches, 0, SLICE_BYTES):
        yield pairs_in(batch.column(0), deal)


def count_pairs(texts: DataFrame, deal: Deal) -> DataFrame:
    """How often every word follows every other, one row per slot, sorted by word."""
    def build(rows: pa.Table) -> pa.Table:
        names, contexts = unpack48(rows["a"].to_pylist()), unpack48(rows["b"].to_pylist())
        n = np.frombuffer(b"".join(rows["c"].to_pylist()), "<u4").astype(np.int64)
        keys = pair_keys(names, contexts)
        order = np.argsort(keys)
        at, _ = runs(keys[order])
        n, one = np.add.reduceat(n[order], at), order[at]
        by_word = np.argsort(names[one], kind="stable")
        one = one[by_word]
        return _parcel_table([(rows["slot"][0].as_py(), 0, _PAIRS, pack48(names[one]), pack48(contexts[one]),
                               n[by_word].astype("<i8"))])

    return (texts.mapInArrow(lambda batches: count_slices(batches, deal), PARCEL)
            .groupBy("slot").applyInArrow(build, PARCEL))


def _pairs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, contexts and customers of a row of pairs."""
    return unpack48([row["a"]]), unpack48([row["b"]]), np.frombuffer(row["c"], "<i8")


def busy_pairs(pairs: DataFrame) -> DataFrame:
    """The pairs met more than once, each at one table, and how many other pairs
    their words have in the slot."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            names, contexts, n = _pairs(row)
            busy = n > 1
            first, _ = runs(names)
            words, alone = names[first], np.add.reduceat((~busy).astype(np.int64), first)
            alone = alone[_find(words, names[busy][runs(names[busy])[0]])[0]]
            yield _parcels([(row["slot"], 0, _BUSY, pack48(names[busy]), pack48(contexts[busy]), n[busy],
                             np.ones(busy.sum(), "<i4"), alone)])

    return pairs.mapInArrow(pick, PARCEL)


def count_places(pairs: DataFrame, deal: Deal) -> DataFrame:
    """Customers and pairs of every restaurant, dealt by context."""
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, contexts, n = _pairs(row)
            names, sums = _add_up(contexts, np.stack([n, np.ones_like(n)]))
            yield _parcels([(slot, 0, _PLACES, pack48(names[m]), sums[0, m], sums[1, m])
                            for slot, m in _by_slot(deal.contexts(names))])

    def add(rows: pa.Table) -> pa.Table:
        values = np.stack([np.frombuffer(b"".join(rows[c].to_pylist()), "<i8") for c in "bc"])
        names, sums = _add_up(unpack48(rows["a"].to_pylist()), values)
        return _parcel_table([(rows["slot"][0].as_py(), 0, _PLACES, pack48(names), sums[0], sums[1])])

    return pairs.mapInArrow(tell, PARCEL).groupBy("slot").applyInArrow(add, PARCEL)


def exchange(places: DataFrame, busy: DataFrame, asking: DataFrame | None, deal: Deal) -> DataFrame:
    """Totals of restaurants (customers, then tables in each sample), for the slots
    whose pairs are in them and, as ``_PLACES``, by context.

    A restaurant has a table for each pair, and what the busy pairs have beyond one.
    ``asking`` are the pairs that need totals; if None, the busy ones get those of
    the last sample.
    """
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            names, contexts, _ = _pairs(row)
            more = np.frombuffer(row["d"], "<i4").reshape(-1, len(names)) - 1 if len(names) else np.zeros((1, 0), int)
            found, sums = _add_up(contexts, more if all_ask else more[-1:])
            yield _parcels([(slot, row["slot"], _TOLD if all_ask else _ASKED, pack48(found[m]),
                             np.ascontiguousarray(sums[:, m]).astype("<i8")) for slot, m in _by_slot(deal.contexts(found))])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = np.unique(_pairs(row)[1])
            yield _parcels([(slot, row["slot"], _ASKED, pack48(found[m])) for slot, m in _by_slot(deal.contexts(found))])

    def reply(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        own = next(r for r in rows if r["kind"] == _PLACES)
        names = unpack48([own["a"]])
        customers, tables = np.frombuffer(own["b"], "<i8"), np.frombuffer(own["c"], "<i8")[None]
        for row in rows:
            if row["kind"] != _PLACES and row["b"]:
                at = np.searchsorted(names, unpack48([row["a"]]))
                more = np.frombuffer(row["b"], "<i8").reshape(-1, len(at))
                tables = np.repeat(tables, len(more) // len(tables), 0)
                tables[:, at] += more
        out = [(own["slot"], 0, _PLACES, own["a"], customers, tables)] if all_ask else []
        for row in rows:
            if row["kind"] == _ASKED:
                at = np.searchsorted(names, unpack48([row["a"]]))
                out.append((row["source"], 0, _REPLY, row["a"], customers[at], np.ascontiguousarray(tables[:, at])))
        return _parcel_table(out)

    all_ask = asking is not None
    sent = busy.mapInArrow(tell, PARCEL).union(places)
    if all_ask:
        sent = sent.union(asking.mapInArrow(ask, PARCEL))
    return sent.groupBy("slot").applyInArrow(reply, PARCEL)


def _totals_for(contexts: np.ndarray, replies: list[dict], samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Customers and tables (by sample) of each context's restaurant."""
    names = unpack48([r["a"] for r in replies])
    values = [np.concatenate([np.frombuffer(r["b"], "<i8") for r in replies] or [np.zeros(0, np.int64)])[None]]
    tables = [np.frombuffer(r["c"], "<i8").reshape(-1, len(r["a"]) // 6) for r in replies]
    values.append(np.concatenate([np.repeat(t, samples // len(t), 0) for t in tables] or [np.zeros((samples, 0), int)], 1))
    order = np.argsort(names)
    at = order[_find(names[order], contexts)[0]]
    return values[0][0, at], values[1][:, at]


@dataclass
class Totals:
    """What all restaurants hold together, and the common words' customers and tables."""

    tokens: int
    words: int
    tables: int
    discount: float
    parent_discount: float
    common: np.ndarray
    common_customers: np.ndarray
    common_tables: np.ndarray

    def parent(self, tables: np.ndarray) -> np.ndarray:
        """Probability in the parent of words with so many tables below it."""
        return (tables - self.parent_discount) / (STRENGTH + self.tables)

    def unseen(self) -> float:
        """Probability in the parent that a new word is served."""
        return (STRENGTH + self.parent_discount * self.words) / (STRENGTH + self.tables)


def _discount(ones: int, twos: int) -> float:
    return min(max(ones / max(ones + 2 * twos, 1), 0.05), 0.95)


def _sum_by_key(rows: DataFrame, measure) -> dict[int, tuple[int, int]]:
    """Sums of ``measure``'s keys, values and other values over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.asarray(x).astype(np.int64)) for x in measure(row)],
                                             ["key", "n", "other"])

    found = rows.mapInArrow(run, "key long, n long, other long").groupBy("key").agg(F.sum("n"), F.sum("other")).collect()
    return {r[0]: (r[1], r[2]) for r in found}


def count_totals(pairs: DataFrame, common: np.ndarray) -> dict[int, tuple[int, int]]:
    """Under -1 tokens and pairs, under -2 pairs met once and twice, under -3 words
    that are not common, under -4 those of them with one and with two pairs, all met
    once; under a common word's name its customers and pairs."""
    def measure(row: dict) -> list:
        names, _, n = _pairs(row)
        first, length = runs(names)
        words, customers = names[first], np.add.reduceat(n, first)
        known = _find(common, words)[1]
        still = ~known & (customers == length)
        return [np.append(words[known].astype(np.int64), [-1, -2, -3, -4]),
                np.append(customers[known], [n.sum(), (n == 1).sum(), (~known).sum(), (still & (length == 1)).sum()]),
                np.append(length[known], [len(n), (n == 2).sum(), 0, (still & (length == 2)).sum()])]

    return _sum_by_key(pairs, measure)


def gather_totals(busy: DataFrame, counted: dict[int, tuple[int, int]], common: np.ndarray) -> Totals:
    """The totals with the busy pairs' last tables."""
    def measure(row: dict) -> list:
        names, _, n = _pairs(row)
        tables = np.frombuffer(row["d"], "<i4")[-len(n):].astype(np.int64) if len(n) else n
        first, _ = runs(names)
        more = np.add.reduceat(tables - 1, first) if len(first) else n
        below = (np.add.reduceat(tables, first) if len(first) else n) + np.frombuffer(row["e"], "<i8")
        known = _find(common, names[first])[1]
        return [np.append(names[first][known].astype(np.int64), [-1, -4]),
                np.append(more[known], [more.sum(), (~known & (below == 1)).sum()]),
                np.append(np.zeros(known.sum()), [0, (~known & (below == 2)).sum()])]

    more, none = _sum_by_key(busy, measure), (0, 0)
    customers, tables = (np.array([counted.get(w, none)[i] for w in common.tolist()], np.int64) for i in (0, 1))
    tables = tables + np.array([more.get(w, none)[0] for w in common.tolist()], np.int64)
    one, two = (counted.get(-4, none)[i] + more.get(-4, none)[i] + int((tables == i + 1).sum()) for i in (0, 1))
    return Totals(counted.get(-1, none)[0], counted.get(-3, none)[0] + len(common),
                  counted.get(-1, none)[1] + more.get(-1, none)[0], _discount(*counted.get(-2, none)),
                  _discount(one, two), common, customers, tables)


def sweep(busy: DataFrame, places: DataFrame, totals: Totals, deal: Deal, number: int, kept: int) -> DataFrame:
    """Seat the busy pairs' customers anew, twice, given all restaurants' totals.
    The tables of the last ``kept`` samples stay before the new ones."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        own = next(r for r in rows if r["kind"] == _BUSY)
        names, contexts, n = _pairs(own)
        if not len(n):
            return _parcel_table([(own["slot"], 0, _BUSY, *(own[c] for c in "abcde"))])
        random = np.random.default_rng([number, own["slot"]])
        _, held = _totals_for(contexts, [r for r in rows if r["kind"] == _REPLY], 1)
        pull = STRENGTH + totals.discount * held[0]
        before = np.frombuffer(own["d"], "<i4").reshape(-1, len(n))
        first, pairs = runs(names)
        tables, alone = before[-1].astype(np.int64), np.frombuffer(own["e"], "<i8")
        at, known = _find(totals.common, names[first])
        elsewhere = alone.copy()
        if known.any():
            elsewhere[known] = totals.common_tables[at[known]] - np.add.reduceat(tables, first)[known]
        for _ in range(2):
            parent = totals.parent(np.add.reduceat(tables, first) + elsewhere)
            tables = seat(n, pull * np.repeat(parent, pairs), totals.discount, random)
        out = np.vstack([before[len(before) - kept:], tables]).astype("<i4")
        return _parcel_table([(own["slot"], 0, _BUSY, own["a"], own["b"], own["c"], out, own["e"])])

    replies = exchange(places, busy, None, deal)
    return busy.union(replies).groupBy("slot").applyInArrow(run, PARCEL)


@dataclass
class Model:
    """A learned model.

    ``seatings`` has for each slot its words with their counts and probabilities in
    the parent, and its pairs with their averaged probabilities. ``places`` has the
    restaurants' totals. ``samples`` has the totals of each kept sample.
    """

    seatings: DataFrame
    places: DataFrame
    deal: Deal
    samples: list[Totals]

    @property
    def tokens(self) -> int:
        return self.samples[0].tokens

    @property
    def words(self) -> int:
        return self.samples[0].words


def _back_off(customers: np.ndarray, tables: np.ndarray, discount: float) -> np.ndarray:
    """For each restaurant, the chance that its next customer opens a table."""
    return (STRENGTH + discount * tables) / (STRENGTH + customers)


def _predict(pairs: DataFrame, busy: DataFrame, replies: DataFrame, samples: list[Totals]) -> DataFrame:
    """Every slot's words and pairs with their probabilities."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        own, moved = (next(r for r in rows if r["kind"] == k) for k in (_PAIRS, _BUSY))
        names, contexts, n = _pairs(own)
        tables = np.ones((len(samples), len(n)), np.int64)
        if (n > 1).any():
            tables[:, n > 1] = np.frombuffer(moved["d"], "<i4").reshape(len(samples), -1)
        customers, held = _totals_for(contexts, [r for r in rows if r["kind"] == _REPLY], len(samples))
        first, length = runs(names)
        shared = np.stack([t.parent(np.add.reduceat(s, first)) for t, s in zip(samples, tables, strict=True)])
        at, known = _find(samples[0].common, names[first])
        for i, t in enumerate(samples):
            if known.any():
                shared[i, known] = t.parent(t.common_tables[at[known]])
        discount = samples[0].discount
        chance = np.mean([(n - discount * tables[i]) / (STRENGTH + customers)
                          + _back_off(customers, held[i], discount) * np.repeat(shared[i], length)
                          for i in range(len(samples))], 0)
        keys = pair_keys(names, contexts)
        order = np.argsort(keys)
        return _parcel_table([(own["slot"], 0, _WORDS, pack48(names[first]), np.add.reduceat(n, first),
                               shared.astype("<f4"), _pack_sorted(keys[order]), chance[order].astype("<f4"))])

    rows = pairs.union(busy).union(replies)
    return _in_parts(lambda part: rows.filter(F.col("slot") % PARTS == part).groupBy("slot").applyInArrow(run, PARCEL))


def learn(texts: DataFrame, text_column: str = "text", common: int = COMMON) -> Model:
    """Learn from all ``texts``. A null text is empty: it has its end alone."""
    texts, spark = texts.select(text_column), texts.sparkSession
    deal, folder = deal_for(texts, common), workspace(spark, "language-model")
    pairs = _keep(count_pairs(texts, deal), f"{folder}/learning/pairs")
    places = _keep(count_places(pairs, deal), f"{folder}/learning/places")
    counted, busy = count_totals(pairs, deal.common), _keep(busy_pairs(pairs), f"{folder}/learning/busy-0")
    totals, samples = gather_totals(busy, counted, deal.common), []
    for number in range(BURN_IN + SAMPLES):
        busy = _keep(sweep(busy, places, totals, deal, number, len(samples)), f"{folder}/learning/busy-{number + 1}")
        discard(spark, f"{folder}/learning/busy-{number}")
        totals = gather_totals(busy, counted, deal.common)
        if number >= BURN_IN:
            samples.append(totals)
    answers = _keep(exchange(places, busy, pairs, deal), f"{folder}/learning/answers")
    places = _keep(answers.filter(F.col("kind") == _PLACES), f"{folder}/places")
    seatings = _predict(pairs, busy, answers.filter(F.col("kind") == _REPLY), samples)
    discard(spark, f"{folder}/learning")
    return Model(seatings, places, deal, samples)


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts: ``doc_id``, ``n_tokens`` (words and one end), ``n_known``
    (those met in training), ``base_score`` (add-one word frequencies) and
    ``score``, both log10 probabilities of the text.

    As in the base, all words never met in training are one event.
    """
    deal, samples, size = model.deal, model.samples, model.tokens + model.words + 1
    unseen = np.array([[t.unseen()] for t in samples])
    common_shared = np.stack([t.parent(t.common_tables) for t in samples])

    def questions(batch: pa.RecordBatch, source: int) -> pa.RecordBatch:
        names, first = tokens(batch.column(1))
        ids = batch.column(0)
        rows = [(source % deal.slots, source, _TEXTS, ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(False),
                 np.diff(first))]
        order = np.argsort(names)
        contexts = contexts_of(names)[order]
        owner = np.repeat(np.arange(len(batch), dtype="<u2"), np.diff(first))[order]
        names = names[order]
        for slot, m in _by_slot(deal.pairs(names, contexts)):
            # A word that comes often travels once, with its number of tokens.
            words = names[m]
            at, times = runs(words)
            rows.append((slot, source, _ASKED, pack48(words[at]), pack48(contexts[m]), owner[m], times.astype("<u4")))
        return _parcels(rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, 1, SLICE_BYTES)):
            yield questions(batch, part << 32 | number)

    def send_on(left: list[tuple]) -> list[tuple]:
        """Words of many texts that wait for their restaurants, one row for each slot."""
        contexts, texts, chances = (np.concatenate(c) for c in zip(*left, strict=True))
        # The parent knows words by their number of tables, so few chances differ.
        width = chances.shape[1] * 4
        distinct, which = np.unique(np.ascontiguousarray(chances).view(f"V{width}" if width > 8 else f"<u{width}").ravel(),
                                    return_inverse=True)
        which = which.astype("<u2" if len(distinct) <= 1 << 16 else "<u4")
        return [(slot, 0, _OPEN, pack48(contexts[m]), texts[m], which[m], distinct)
                for slot, m in _by_slot(deal.contexts(contexts))]

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        own = held.to_pylist()[0] if len(held) else dict.fromkeys("abcde", b"")
        counts = np.frombuffer(own["b"], "<i8")
        shared = np.frombuffer(own["c"], "<f4").reshape(len(samples), -1)
        known_words = ((Places(unpack48([own["a"]])), counts, shared),
                       (Places(deal.common), samples[0].common_customers, common_shared))
        pairs, scores = Places(_unpack_sorted(own["d"]), 64), np.log10(np.frombuffer(own["e"], "<f4").astype(float))
        out, left, waiting = [], [], 0

        def look_up(rows: list[dict]) -> None:
            """Answer many texts' words at once; those whose pair is new are left."""
            names, times = unpack48([r["a"] for r in rows]), np.frombuffer(b"".join(r["d"] for r in rows), "<u4")
            contexts, owner = unpack48([r["b"] for r in rows]), np.frombuffer(b"".join(r["c"] for r in rows), "<u2")
            lengths, sources = [len(r["c"]) // 2 for r in rows], np.array([r["source"] for r in rows])
            # All texts of these rows are numbered through.
            ends = np.cumsum(lengths)
            texts = 1 + np.maximum.reduceat(owner, ends - lengths).astype(np.int64)
            first = np.cumsum(texts) - texts
            place = owner + np.repeat(first, lengths)
            n, parent = np.zeros(len(names), np.int64), np.repeat(unseen, len(names), 1)
            for words, count, chance in known_words:
                at, here = words.find(names)
                n[here], parent[:, here] = count[at[here]], chance[:, at[here]]
            at, met = pairs.find(pair_keys(np.repeat(names, times), contexts))
            score = np.zeros(len(contexts))
            score[met] = scores[at[met]]
            sums = [np.bincount(place, v) for v in (np.repeat(n > 0, times), np.repeat(np.log10((n + 1) / size), times), score)]
            some = np.flatnonzero(np.bincount(place))
            cuts = np.searchsorted(some, np.append(first, len(sums[0])))
            for row, start, a, b in zip(rows, first, cuts[:-1], cuts[1:], strict=True):
                m = some[a:b]
                out.append((row["slot"], row["source"], _SUMS, (m - start).astype("<u2"), sums[0][m].astype("<u4"),
                            sums[1][m], sums[2][m]))
            open_ = np.flatnonzero(~met)
            left.append((contexts[open_], np.repeat(sources << 16, lengths)[open_] | owner[open_],
                         parent.T.astype("<f4")[np.repeat(np.arange(len(names)), times)[open_]]))

        rows, gathered = [], 0
        for row in _rows(asked.to_batches()):
            if row["kind"] == _TEXTS:
                out.append((row["slot"], row["source"], _TEXTS, row["a"], row["b"], row["c"]))
                continue
            rows.append(row)
            gathered += len(row["c"]) // 2
            if gathered >= ANSWER_TOKENS:
                look_up(rows)
                rows, gathered = [], 0
                waiting += len(left[-1][0])
                if waiting >= OPEN_TOKENS:
                    out += send_on(left)
                    left.clear()
                    waiting = 0
        if rows:
            look_up(rows)
        return _parcel_table(out + (send_on(left) if left else []))

    def back_off(asked: pa.Table, held: pa.Table) -> pa.Table:
        own = held.to_pylist()[0] if len(held) else dict.fromkeys("abc", b"")
        names, customers = unpack48([own["a"]]), np.frombuffer(own["b"], "<i8")
        tables = np.frombuffer(own["c"], "<i8").reshape(-1, len(names)) if len(names) else np.zeros((1, 0))
        chances = np.broadcast_to(_back_off(customers, tables, samples[0].discount), (len(samples), len(names)))
        found = []
        for row in _rows(asked.to_batches()):
            contexts = unpack48([row["a"]])
            at, known = _find(names, contexts)
            # After a word never met in training, only the parent is left.
            chance = np.ones((len(samples), len(contexts)))
            chance[:, known] = chances[:, at[known]]
            which = np.frombuffer(row["c"], f"<u{len(row['c']) // len(contexts)}")
            chance *= np.frombuffer(row["d"], "<f4").reshape(-1, len(samples))[which].T
            found.append(_add_up(np.frombuffer(row["b"], "<i8"), np.log10(chance.mean(0))[None]))
        if not found:
            return _parcel_table([])
        texts, sums = _add_up(np.concatenate([t for t, _ in found]), np.concatenate([s for _, s in found], 1))
        at, length = runs(texts >> 16)
        none = np.zeros(int(length.max()))
        return _parcel_table([(0, int(texts[a] >> 16), _SUMS, (texts[a:a + n] & 0xFFFF).astype("<u2"),
                               none[:n].astype("<u4"), none[:n], sums[0, a:a + n])
                              for a, n in zip(at.tolist(), length.tolist(), strict=True)])

    def finish(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        own = next(r for r in rows if r["kind"] == _TEXTS)
        ids, missing = np.frombuffer(own["a"], "<i8"), np.frombuffer(own["b"], bool)
        known, base, score = np.zeros((3, len(ids)))
        for row in rows:
            if row["kind"] == _SUMS:
                texts = np.frombuffer(row["a"], "<u2")
                known[texts] += np.frombuffer(row["b"], "<u4")
                base[texts] += np.frombuffer(row["c"])
                score[texts] += np.frombuffer(row["d"])
        return pa.table({"doc_id": pa.array(ids, mask=missing), "n_tokens": np.frombuffer(own["c"], "<i8"),
                         "n_known": known.astype(np.int64), "base_score": base, "score": score})

    def run(part: int) -> DataFrame:
        answers = _keep(
            rows.filter(F.pmod(F.xxhash64(id_column), F.lit(PARTS)) == part).mapInArrow(read, PARCEL)
            .groupBy("slot").cogroup(model.seatings.groupBy("slot")).applyInArrow(answer, PARCEL), f"{folder}/{part}")
        waiting = (answers.filter(F.col("kind") == _OPEN).groupBy("slot").cogroup(model.places.groupBy("slot"))
                   .applyInArrow(back_off, PARCEL))
        scored = cut_lineage(answers.filter(F.col("kind") != _OPEN).union(waiting)
                             .groupBy("source").applyInArrow(finish, schema))
        discard(spark, f"{folder}/{part}")
        return scored

    spark = documents.sparkSession
    folder = workspace(spark, "language-model")
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    rows = documents.select(F.col(id_column).cast("long").alias(id_column), text_column)
    return reduce(DataFrame.unionByName, [run(part) for part in range(PARTS)])
