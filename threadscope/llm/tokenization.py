"""Token ids of whole text columns under a byte-level BPE vocabulary file.

A byte-level tokenizer first splits a text into pieces (words with their
leading space, numbers, runs of signs, white space) and then encodes each
piece by itself. This module splits a whole Arrow column at once, encodes each
distinct piece once and looks repeated pieces up in a bounded table.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from threadscope.llm.text_arrays import span_hashes, spread, text_bytes

# A tokenizer takes "don't" apart before these endings.
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
_LETTER, _NUMBER, _SIGN, _SPACE = 0, 1, 2, 3
_UNICODE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                  0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_BLOCK_CHARS = 1 << 19


@functools.cache
def _character_kinds() -> np.ndarray:
    """For each code point: letter, number, white space or other sign."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _SIGN)
                         for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[list(_UNICODE_SPACE)] = _SPACE
    return table


def piece_starts(chars: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where each piece starts, as flags per character.

    ``edges`` flags characters that no piece may reach across from the left
    (starts of texts and of control tokens).
    """
    size = len(chars)
    kind = _character_kinds()[chars]
    space = kind == _SPACE
    starts = edges.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    blank = chars == 0x20
    # The last white-space character before other text stands by itself, or
    # leads the next piece when it is a plain space.
    lasts = space[:-1] & ~space[1:] & ~edges[1:]
    starts[:-1] |= lasts
    starts[1:] &= ~(lasts & blank[:-1])
    quotes = np.flatnonzero((chars == 0x27) & starts)
    quotes = quotes[quotes + 1 < size]
    for ending in _ENDINGS:
        width = len(ending)
        at = quotes[quotes + width < size]
        for step, letter in enumerate(ending, 1):
            at = at[(chars[at + step] == ord(letter)) & ~edges[at + step]]
        starts[at + 1] = False
        after = at[at + width + 1 < size] + width + 1
        starts[after] = True
    return starts


class PieceEncoder:
    """Encodes string columns with a table of recently met pieces.

    ``encode`` maps a list of distinct pieces to their id lists, given as one
    flat array and the length of each. The table has a fixed number of slots:
    a new piece takes the slot of an older one, so memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 controls: dict[str, int], slots: int = 1 << 20):
        self._encode = encode
        self._controls = controls
        self._control = re.compile("|".join(map(re.escape, sorted(controls, key=len, reverse=True)))
                                   or r"(?!)")
        self._slots = slots
        self._clear(6 * slots)

    def _clear(self, pool: int) -> None:
        self._key = np.zeros(self._slots, np.uint64)
        self._at = np.zeros(self._slots, np.int32)
        self._length = np.zeros(self._slots, np.int32)
        self._pool = np.zeros(pool, np.int32)
        self._used = 0

    def _block(self, text: str, cuts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts and how many each text has; ``cuts``: where
        the texts start, in characters, and the end; ``size``: its bytes."""
        if not text:
            return np.zeros(0, np.int32), np.zeros(len(cuts) - 1, np.int64)
        # A text has at most one id per byte.
        if self._used + size > len(self._pool):
            self._clear(max(size, len(self._pool)))
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        edges = np.zeros(len(chars) + 1, bool)
        edges[cuts] = True
        controls = []
        if any(word in text for word in self._controls):
            for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                controls += [m.span() for m in self._control.finditer(text, low, high)]
        for low, high in controls:
            edges[[low, high]] = True
        flags = piece_starts(chars, edges[:-1])
        for low, high in controls:
            flags[low + 1:high] = False
        begin = np.flatnonzero(flags)
        end = np.append(begin[1:], len(chars))
        keys = span_hashes(chars.astype(np.uint64) + np.uint64(1), begin, end)
        slot = (keys >> np.uint64(40)).astype(np.int64) % self._slots
        missing = np.flatnonzero(self._key[slot] != keys)
        if len(missing):
            new, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            first = missing[first]
            pieces = [text[a:b] for a, b in zip(begin[first].tolist(), end[first].tolist(), strict=True)]
            fresh, lengths = self._encode(pieces)
            at = (self._used + np.cumsum(lengths) - lengths).astype(np.int32)
            self._pool[self._used:self._used + len(fresh)] = fresh
            self._used += len(fresh)
            where = self._at[slot]
            length = self._length[slot]
            where[missing], length[missing] = at[which], lengths[which]
            new_slot = slot[first]
            self._key[new_slot] = new
            # Two new pieces may want one slot; the key that won decides.
            won = self._key[new_slot] == new
            self._at[new_slot[won]], self._length[new_slot[won]] = at[won], lengths[won]
        else:
            where, length = self._at[slot], self._length[slot]
        ids = self._pool[spread(where.astype(np.int64), length.astype(np.int64))]
        upto = np.append(0, np.cumsum(length, dtype=np.int64))
        return ids, np.diff(upto[np.searchsorted(begin, cuts)])

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and each text's number of ids.

        A null text is empty. Texts are cut into blocks between texts only, so
        a text is always encoded whole.
        """
        data, offsets = text_bytes(column)
        ids, counts = [], []
        first, texts = 0, len(offsets) - 1
        while first < texts:
            last = int(np.searchsorted(offsets, offsets[first] + _BLOCK_CHARS, "right")) - 1
            last = min(max(last, first + 1), texts)
            part = data[offsets[first]:offsets[last]]
            heads = np.append(0, np.cumsum((part & 0xC0) != 0x80))
            cuts = heads[offsets[first:last + 1] - offsets[first]]
            got, n = self._block(part.tobytes().decode("utf-8"), cuts, len(part))
            ids.append(got)
            counts.append(n)
            first = last
        if not counts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        return np.concatenate(ids), np.concatenate(counts)


def control_tokens(vocabulary: str) -> dict[str, int]:
    """The control strings that a vocabulary file recognises inside texts."""
    return {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]}


def read_vocabulary(path: str) -> str:
    """A tokenizer file's text, read where the job is planned; it is a few MB
    whatever the corpus, and travels to the tasks with the function."""
    return Path(path).read_text(encoding="utf-8")


@functools.lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> PieceEncoder:
    """An encoder that leaves distinct pieces to the ``tokenizers`` library."""
    from tokenizers import Tokenizer

    one_thread()
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return flatten(ids, int(lengths.sum())), lengths

    return PieceEncoder(encode, control_tokens(vocabulary))


def one_thread() -> None:
    """Keep the ``tokenizers`` library to the calling thread: Spark already runs a
    task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


def flatten(lists: Iterable[list[int]], total: int) -> np.ndarray:
    return np.fromiter((i for ids in lists for i in ids), np.int32, total)


def pack_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column with each text's ids as little-endian 32-bit integers."""
    offsets = np.append(0, np.cumsum(4 * counts)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])


def closed_ids(column: pa.Array, vocabulary: str, end: int) -> pa.Array:
    """Ids of each whole text by the ``tokenizers`` library, closed by ``end``,
    packed as little-endian unsigned 32-bit integers. A null or empty text has
    the closing id alone."""
    ids, counts = library_encoder(vocabulary).encode_column(column)
    return pack_ids(np.insert(ids, np.cumsum(counts), end), counts + 1)


def token_ids(text: Column, vocabulary: str, end: int) -> Column:
    """``closed_ids`` as a column expression."""
    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        return closed_ids(column, vocabulary, end)

    return encode(text)
