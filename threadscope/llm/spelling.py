"""Spelling variants of words, found with a variable-length gram index.

Words one insertion, deletion or replacement apart are near. Comparing all words
is out of the question, so words are looked up by the grams they share. Grams of
one length would not do: some are in half of all words, others in two. Here a gram
grows until it is rare, by a dictionary of frequent grams that is pruned to a fixed
size. Since reading a gram never looks past its end, an edit changes only grams
that it lies in. Of two grams that do not overlap, one edit leaves one alone, so
each word needs to merge two lists. The edit lies between the two grams or in one of
them, so the letters outside the other one are untouched as well, and only entries
that agree in them are candidates. Those are verified letter by letter.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from threadscope.session import cut_lineage

SHORTEST = 2
LONGEST = 5
# A gram is frequent if it makes up more than one in this many of all grams. The
# dictionary then has at most this many grams of each length.
FREQUENT = 1 << 14

# Letters and pairs compared at once; longer words are compared one by one.
_WIDTH, _PAIRS = 64, 1 << 18

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of Latin letters in every text, as ``key`` and ``word``.

    A to Z become small letters; accented capitals stay. A null text has no words."""
    runs = documents.select(F.col(key).alias("key"), F.explode(
        F.regexp_extract_all(text, F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("word"))
    small = F.lower("word")
    return runs.withColumn("word", F.when(small == F.col("word"), small)
                           .otherwise(F.translate("word", _CAPITALS, _SMALL)))


def count_words(runs: DataFrame, letters: int = LONGEST, least: int = 3) -> DataFrame:
    """The distinct words of at least ``letters`` letters that occur ``least`` times
    or more, with their count ``n``."""
    return (runs.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least))


def frequent_grams(words: DataFrame, share: int = FREQUENT) -> set[str]:
    """Grams shorter than ``LONGEST`` that make up more than one in ``share`` of all
    grams of their length. At most ``share`` of each length, whatever the corpus."""
    spelled = words.select(_closed("word"), F.length("word").alias("size"))
    total = spelled.agg(F.sum(F.col("size") + 1)).first()[0] or 0
    grams = F.flatten(F.transform(F.sequence(F.lit(SHORTEST), F.lit(LONGEST - 1)), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") + 3 - length), lambda at: F.substring("closed", at, length))))
    counted = spelled.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    return {row.gram for row in counted.where(F.col("n") > total / share).collect()}


def _closed(word: str):
    """The word between two marks, so that its ends make grams of their own."""
    return F.concat(F.lit("^"), F.col(word), F.lit("$")).alias("closed")


def decompose(closed: str, frequent: set[str]) -> list[int]:
    """Where the gram that starts at each letter ends: as soon as it is rare, has
    ``LONGEST`` letters or meets the end of the word."""
    ends = []
    for start in range(len(closed) - 1):
        end, last = start + SHORTEST, min(start + LONGEST, len(closed))
        while end < last and closed[start:end] in frequent:
            end += 1
        ends.append(end)
    return ends


def lists_to_merge(ends: list[int], size: int) -> tuple[int, int]:
    """The starts of two grams of which any one edit leaves at least one unchanged.

    The first starts in the word's first half, the second in its other half after
    the first has ended. The pair is taken that leaves most letters on both sides of
    a cut, since lists are short where grams and the letters outside them are many."""
    return max(((first, second) for first in range(size // 2 + 1)
                for second in range(max(ends[first], size // 2), size - 1)),
               key=lambda pair: (min(ends[pair[0]], size - pair[1]), ends[pair[0]] - pair[1]))


def _postings(frequent: set[str]):
    """The lists each word stands in, and those it has to merge (``asks``).

    A list is named by a gram and its distance from the word's start (``side`` 0)
    or end (1): what an edit leaves alone keeps its distance from one of them.
    ``outside`` has the letters between the gram and that end."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                closed = f"^{word}$"
                size, half = len(closed), len(closed) // 2
                ends = decompose(closed, frequent)
                asked = lists_to_merge(ends, size)
                rows += [(word, n, closed[at:ends[at]], closed[:at], at, 0, at == asked[0]) for at in range(half + 1)]
                rows += [(word, n, closed[at:ends[at]], closed[ends[at]:], size - at, 1, at == asked[1])
                         for at in range(half, size - 1)]
            types = {"word": pa.string(), "n": pa.int64(), "gram": pa.string(), "outside": pa.string(),
                     "distance": pa.int32(), "side": pa.int32(), "asks": pa.bool_()}
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)],
                                             [*types])

    return read


def _merge_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words of every list, whose rows come together and by ascending ``size``.

    One list at a time is held whole: the words that share a gram and all letters
    outside it."""
    held = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
        if not held:
            continue
        names = held["list"].to_numpy()
        done = len(names) if batch is None else int(np.searchsorted(names, names[-1]))
        if done:
            yield from _near_in_lists(held.slice(0, done))
            held = held.slice(done)


def _near_in_lists(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compare each asking word with the words in its list that have as many letters or one more."""
    words, size = rows["word"].to_pylist(), rows["size"].to_numpy().astype(np.int64)
    width = min(int(size.max()), _WIDTH)
    letters = np.array(words, f"U{width + 1}").view(np.uint32).reshape(len(words), -1)
    # Few letters are in use, so each fits a byte.
    used = np.unique(np.append(letters, 0))
    letters = np.searchsorted(used, letters).astype(np.uint8 if len(used) <= 256 else np.uint32)
    run = np.cumsum(np.append(0, np.diff(rows["list"].to_numpy()) != 0)) * (int(size.max()) + 2) + size
    asking = np.flatnonzero(rows["asks"].to_numpy(zero_copy_only=False))
    first = np.searchsorted(run, run[asking])
    count = np.searchsorted(run, run[asking] + 1, "right") - first
    ends = np.cumsum(count)
    for at in range(0, int(ends[-1]) if len(ends) else 0, _PAIRS):
        # A slice of all pairs, wherever it cuts the lists.
        pair = np.arange(at, min(at + _PAIRS, int(ends[-1])))
        who = np.searchsorted(ends, pair, "right")
        short, long = asking[who], first[who] + pair - (ends - count)[who]
        near = np.zeros(len(pair), bool)
        wide = size[long] > width
        near[wide] = [_one_edit(words[a], words[b]) for a, b in zip(short[wide], long[wide], strict=True)]
        for more in (0, 1):
            some = np.flatnonzero(~wide & (size[long] - size[short] == more))
            a, b = letters[short[some]], letters[long[some]]
            off = a != b
            if more:
                # From the first difference on, the longer word is one letter behind.
                behind = (a[:, :-1] != b[:, 1:]) & (np.arange(width) >= off.argmax(1)[:, None])
                near[some] = ~behind.any(1)
            else:
                near[some] = off.sum(1) == 1
        found, other = rows.take(long[near]), rows.take(short[near])
        yield from pa.table({"word": found["word"], "n": found["n"], "other": other["word"],
                             "other_n": other["n"]}).combine_chunks().to_batches()


def _one_edit(short: str, long: str) -> bool:
    same = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short != long and short[same + (len(short) == len(long)):] == long[same + 1:]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words among ``words`` (distinct ``word``, of at least
    ``LONGEST`` letters, and ``n``), both ways: ``word``, ``n``, ``other``, ``other_n``."""
    postings = words.select("word", "n").mapInArrow(
        _postings(frequent_grams(words)),
        "word string, n long, gram string, outside string, distance int, side int, asks boolean")
    lists = postings.select(F.xxhash64("gram", "outside", "distance", "side").alias("list"),
                            F.length("word").alias("size"), "word", "n", "asks")
    found = (lists.repartition("list").sortWithinPartitions("list", "size")
             .mapInArrow(_merge_lists, "word string, n long, other string, other_n long"))
    both = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                            F.col("word").alias("other"), F.col("n").alias("other_n")))
    # Words of one length may have found each other.
    return found.select(F.inline(both)).distinct()


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word's usual spelling.

    ``form`` is the most frequent near word, if it occurs at least ``times`` as often
    as the word (equal ones: the first in code-point order), and ``form_n`` its
    count. ``root`` follows forms to the last one and is the word itself without a
    form. ``n_near`` counts near words. No words give no rows.
    """
    words = cut_lineage(words)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    formed = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    variants = cut_lineage(words.join(best, "word", "left").select(
        "word", formed.other.alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-formed.less).alias("form_n")))
    roots = _last_forms(variants.where("form is not null").select("word", F.col("form").alias("root")))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follows ``word`` to ``root`` until a root leads no further. Each step at least
    doubles the count, so chains are short, and each round halves them."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(steps.join(further, "root", "left"))
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return steps
