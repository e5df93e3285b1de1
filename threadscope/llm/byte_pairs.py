"""Byte-pair encoding and decoding over contiguous rank arrays.

Every distinct short piece is one row of two small arrays: the ids of its
current parts and the merge rank of each neighbouring pair. Each round finds
the row's lowest rank, joins that pair, deletes the boundary between its parts
and looks up the ranks on both sides anew; thousands of pieces move through a
round together. Long pieces (a run of one kind of character without a break)
keep their pairs in a heap instead, so their cost stays near linear.
"""

from __future__ import annotations

import functools
import heapq
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from threadscope.llm.text_arrays import spread
from threadscope.llm.tokenization import PieceEncoder, control_tokens, pack_ids

_SHORT = 32
_NO_PAIR = np.int32(np.iinfo(np.int32).max)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level
    vocabulary: itself for visible Latin-1 bytes, else the next one from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class RankedMerges:
    """The merges of a vocabulary file, in order of preference."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        ids = model["vocab"]
        self.byte_ids = np.array([ids[letter] for letter in byte_letters()], np.int32)
        pairs = [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(
            m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
        left, right, rank, merged = np.array(pairs, np.int64).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rank = np.append(rank[order].astype(np.int32), _NO_PAIR)
        self._merged = merged.astype(np.int32)  # by rank
        self._pairs = dict(zip(keys.tolist(), rank.tolist(), strict=True))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; a pair that never merges has the
        greatest integer. Negative ids mark the end of a row."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.searchsorted(self._keys, keys)
        at[at == len(self._keys)] = 0
        return np.where(self._keys[at] == keys, self._rank[at], _NO_PAIR)

    def merge_rows(self, parts: np.ndarray) -> np.ndarray:
        """Merge rows of part ids, padded with -1, until no pair has a rank."""
        parts = parts.copy()
        live, work = np.arange(len(parts)), parts
        ranks = np.full(parts.shape, _NO_PAIR, np.int32)
        ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])
        columns = np.arange(parts.shape[1])
        while len(live):
            best = ranks.argmin(1)
            rows = np.arange(len(live))
            lowest = ranks[rows, best]
            going = lowest != _NO_PAIR
            if not going.all():
                parts[live[~going]] = work[~going]
                live, work, ranks = live[going], work[going], ranks[going]
                best, lowest, rows = best[going], lowest[going], np.arange(len(live))
                if not len(live):
                    break
            # Delete the boundary: all that follows moves one place left.
            source = np.minimum(columns + (columns > best[:, None]), parts.shape[1] - 1)
            work = np.take_along_axis(work, source, 1)
            work[:, -1] = -1
            work[rows, best] = self._merged[lowest]
            source = np.minimum(columns + (columns >= best[:, None]), parts.shape[1] - 1)
            ranks = np.take_along_axis(ranks, source, 1)
            ranks[:, -1] = _NO_PAIR
            after = np.minimum(best + 1, parts.shape[1] - 1)
            ranks[rows, best] = np.where(best + 1 < parts.shape[1],
                                         self.ranks(work[rows, best], work[rows, after]), _NO_PAIR)
            inner = rows[best > 0]
            before = best[inner] - 1
            ranks[inner, before] = self.ranks(work[inner, before], work[inner, before + 1])
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for one long piece, with a heap of ranked pairs."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        rank = self._pairs.get
        heap = [(r, i) for i in range(len(parts) - 1)
                if (r := rank(parts[i] << 32 | parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j < 0 or rank(parts[i] << 32 | parts[j]) != r:
                continue
            parts[i], parts[j], after[i] = int(self._merged[r]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := rank(parts[a] << 32 | parts[b])) is not None:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p >= 0]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after another, and how many each has."""
        raw = [p.encode("utf-8") for p in pieces]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        start = np.cumsum(size) - size
        width = np.maximum(4, 1 << np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))
        lengths = np.zeros(len(raw), np.int64)
        groups: list[tuple[np.ndarray, np.ndarray]] = []
        for columns in np.unique(width[size <= _SHORT]).tolist():
            rows = np.flatnonzero((width == columns) & (size <= _SHORT))
            parts = np.full((len(rows), columns), -1, np.int32)
            held = np.arange(columns) < size[rows, None]
            parts[held] = data[spread(start[rows], size[rows])]
            parts = self.merge_rows(parts)
            lengths[rows] = (parts >= 0).sum(1)
            groups.append((rows, parts[parts >= 0]))
        for row in np.flatnonzero(size > _SHORT).tolist():
            ids = self.merge_long(data[start[row]:start[row] + size[row]].tolist())
            lengths[row] = len(ids)
            groups.append((np.array([row]), np.array(ids, np.int32)))
        out = np.empty(int(lengths.sum()), np.int32)
        at = np.cumsum(lengths) - lengths
        for rows, ids in groups:
            out[spread(at[rows], lengths[rows])] = ids
        return out, lengths


@functools.lru_cache(maxsize=2)
def rank_array_encoder(vocabulary: str) -> PieceEncoder:
    merges, controls = RankedMerges(vocabulary), control_tokens(vocabulary)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = merges.encode(pieces)
        # A control string is one piece and has an id of its own.
        for at in [i for i, piece in enumerate(pieces) if piece in controls]:
            start = int(lengths[:at].sum())
            ids = np.concatenate([ids[:start], [controls[pieces[at]]], ids[start + lengths[at]:]]).astype(np.int32)
            lengths[at] = 1
        return ids, lengths

    return PieceEncoder(encode, controls)


@functools.lru_cache(maxsize=2)
def _token_bytes(vocabulary: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens, one after another; each token's start and length."""
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    tokens = {i: bytes(value[c] for c in token)
              for token, i in json.loads(vocabulary)["model"]["vocab"].items()}
    tokens |= {i: text.encode("utf-8") for text, i in control_tokens(vocabulary).items()}
    ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    length = np.fromiter(map(len, ordered), np.int64, len(ordered))
    return np.frombuffer(b"".join(ordered), np.uint8), np.cumsum(length) - length, length


def decode_ids(ids: np.ndarray, vocabulary: str) -> str:
    """The text of one id array, control tokens included. Bytes that form no
    character (an array cut inside one) become the replacement character."""
    return decode_bytes(ids, vocabulary)[0].decode("utf-8", "replace")


def decode_bytes(ids: np.ndarray, vocabulary: str) -> tuple[bytes, np.ndarray]:
    """The bytes of an id array, and where each id's bytes start; one more offset
    closes the last."""
    data, start, length = _token_bytes(vocabulary)
    return (data[spread(start[ids], length[ids])].tobytes(), np.append(0, np.cumsum(length[ids])))


def encode_text(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit
    integers. Control strings inside a text become their control tokens. A null
    or empty text gives an empty value."""
    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        return pack_ids(*rank_array_encoder(vocabulary).encode_column(column))

    return encode(text)


def decode_text(ids: Column, vocabulary: str) -> Column:
    """The text of packed token ids; null ids give an empty text."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([decode_ids(np.frombuffer(v or b"", "<u4"), vocabulary)
                         for v in column.to_pylist()], pa.string())

    return decode(ids)
