"""Language identification by rank-order profiles.

A language's profile is the order of its most frequent letter sequences (one to
three letters, word edges included). A document is ranked the same way, and its
language is the profile whose order differs least: the sum, over the document's
sequences, of how far out of place each stands.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from threadscope.llm.text_arrays import mix, runs, text_bytes, text_slices

UNKNOWN = "und"
PROFILE_SIZE = 300
# Texts less alike than this to every profile are in none of the languages.
LIKE = 0.2
_BLOCK_BYTES, _BLOCK_TEXTS = 1 << 19, 1 << 12
_MOST = (1 << 20) - 1


@functools.cache
def _small_letters() -> np.ndarray:
    """Each code point's small letter; 0 for all that is no letter."""
    def small(code: int) -> int:
        letter = chr(code)
        low = letter.lower()
        return (ord(low) if len(low) == 1 else code) if letter.isalpha() else 0

    return np.fromiter(map(small, range(sys.maxunicode + 1)), np.uint32, sys.maxunicode + 1)


def letter_sequences(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of a text column as (first text, end text, text of each letter
    sequence within the block, the sequence's 32-bit code)."""
    data, offsets = text_bytes(column)
    first, texts = 0, len(offsets) - 1
    while first < texts:
        last = int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + _BLOCK_TEXTS, texts)
        part = data[offsets[first]:offsets[last]]
        heads = np.append(0, np.cumsum((part & 0xC0) != 0x80))
        sizes = np.diff(heads[offsets[first:last + 1] - offsets[first]])
        chars = np.frombuffer(part.tobytes().decode("utf-8").encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = _small_letters()[chars].astype(np.uint64)
        text = np.repeat(np.arange(last - first), sizes)
        # White space, digits and signs between two words count as one edge.
        kept = letters > 0
        kept[1:] |= (letters[:-1] > 0) & (text[1:] == text[:-1])
        letters, text = letters[kept], text[kept]
        found = [(letters[letters > 0], text[letters > 0])]
        if len(letters) > 1:
            pair = letters[:-1] << np.uint64(21) | letters[1:]
            same = text[1:] == text[:-1]
            found.append((pair[same] | np.uint64(1 << 42), text[1:][same]))
            triple = pair[:-1] << np.uint64(21) | letters[2:]
            same = (text[2:] == text[:-2]) & (letters[1:-1] > 0)
            found.append((triple[same] ^ np.uint64(1 << 63), text[2:][same]))
        codes = np.concatenate([c for c, _ in found])
        yield first, last, np.concatenate([t for _, t in found]), mix(codes) >> np.uint64(32)
        first = last


def learn_profiles(documents: DataFrame, text: str, language: str, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent letter sequences of each language, in order.

    Counts every text with a language; rows without a text or language teach
    nothing. The result has ``size`` numbers per language, whatever the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0, 1 << 22):
            names = batch.column(1).dictionary_encode()
            which = names.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
            parts = []
            for first, _, owner, codes in letter_sequences(batch.column(0)):
                keys = np.sort(which[first + owner] << np.uint64(32) | codes)
                at, length = runs(keys)
                parts.append((keys[at], length))
            if not parts:
                continue
            keys = np.concatenate([k for k, _ in parts])
            order = np.argsort(keys)
            at, _ = runs(keys[order])
            if not len(at):
                continue
            total = np.add.reduceat(np.concatenate([n for _, n in parts])[order], at)
            keys = keys[order][at]
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                 pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(total)],
                ["language", "code", "n"])

    counted = (documents.select(text, language).dropna()
               .mapInArrow(count, "language string, code long, n long")
               .groupBy("language", "code").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "code")
    top = counted.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.language, r.place)):
        profiles.setdefault(row.language, []).append(row.code)
    return profiles


def _by_frequency(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts and codes of ``keys`` (text, then 32-bit code), each text's most
    frequent code first and equally frequent ones by code."""
    text, codes = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
    if len(counts) and counts.max() > _MOST:
        order = np.lexsort((codes, -counts, text))
        return text[order].astype(np.int64), codes[order]
    # Packed in one number each, they sort several times as fast.
    ranked = np.sort(text << np.uint64(52) | (_MOST - counts).astype(np.uint64) << np.uint64(32) | codes)
    return (ranked >> np.uint64(52)).astype(np.int64), ranked & np.uint64(0xFFFFFFFF)


@dataclass
class Profiles:
    """Profiles laid out for lookups: sorted sequence codes and, for each, its
    place in every language (``size`` where it is missing)."""

    languages: list[str]
    codes: np.ndarray
    places: np.ndarray
    size: int

    @classmethod
    def of(cls, profiles: dict[str, list[int]]) -> Profiles:
        languages = sorted(profiles)
        size = max(map(len, profiles.values()), default=1)
        codes = np.unique(np.array([c for p in profiles.values() for c in p], np.uint64))
        places = np.full((len(codes) + 1, len(languages)), size, np.int32)
        for at, language in enumerate(languages):
            order = np.searchsorted(codes, np.array(profiles[language], np.uint64))
            places[order, at] = np.arange(len(order))
        return cls(languages, codes, places, size)

    def nearest(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the index of its language (-1: no letters or nothing
        learned) and how alike the two orders are, from 0 to 1."""
        best = np.full(len(column), -1, np.int64)
        likeness = np.zeros(len(column))
        if not self.languages:
            return best, likeness
        for first, last, owner, codes in letter_sequences(column):
            keys = np.sort(owner.astype(np.uint64) << np.uint64(32) | codes)
            at, length = runs(keys)
            text, codes = _by_frequency(keys[at], length)
            at, length = runs(text)
            place = np.arange(len(text)) - np.repeat(at, length)
            top = place < self.size
            text, place, codes = text[top], place[top], codes[top]
            found = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            found[self.codes[found] != codes] = len(self.codes)
            theirs = self.places[found]
            off = np.where(theirs == self.size, self.size, np.abs(theirs - place[:, None]))
            at, length = runs(text)
            if not len(at):
                continue
            distance = np.add.reduceat(off, at) / (length[:, None] * self.size)
            best[first + text[at]] = distance.argmin(1)
            likeness[first + text[at]] = 1 - distance.min(1)
        return best, likeness


def identify(text: Column, profiles: dict[str, list[int]]) -> Column:
    """A struct of ``language`` and ``likeness`` (0 to 1) for a text column.

    A text that is null or has no letter is ``und`` with likeness 0. Equally
    near languages resolve to the first by name.
    """
    learned = Profiles.of(profiles)

    @F.arrow_udf("language string, likeness double")
    def nearest(column: pa.Array) -> pa.Array:
        best, likeness = learned.nearest(column)
        names = pa.array([*learned.languages, UNKNOWN]).take(
            pa.array(np.where(best < 0, len(learned.languages), best)))
        return pa.StructArray.from_arrays([names, pa.array(likeness)], ["language", "likeness"])

    return nearest(text)
