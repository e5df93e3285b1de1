"""Whole-column text primitives for Arrow batches.

Texts arrive as Arrow string columns. These helpers view a column's bytes as
numpy arrays and find and hash all of its words at once, a bounded block at a
time, so memory does not follow the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19

# White space that separates words: space and tab to carriage return.
_BREAK = np.zeros(256, bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True

_RADIX = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64."""
    out = np.ones(size, np.uint64)
    done = 1
    while done < size:
        step = np.uint64(pow(base, done, 1 << 64))
        out[done:2 * done] = out[:min(done, size - done)] * step
        done *= 2
    return out


class _Radix:
    """Powers of the hash radix and of its inverse, grown on demand."""

    size = 0

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > self.size:
            self.size = max(size, BLOCK + 1)
            self.up = _powers(_RADIX, self.size)
            self.down = _powers(pow(_RADIX, -1, 1 << 64), self.size)
        return self.up, self.down


_radix = _Radix()
# One random 64-bit value per byte; capital and small ASCII letters share one.
_BYTE_VALUE = np.random.default_rng(20).integers(1, _MASK, 256, np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of them can pick a bucket."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span.

    Prefix sums of a polynomial modulo 2**64: the cost follows the number of
    values, not the lengths of the spans.
    """
    up, down = _radix.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]
               + (ends - starts).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts (one more
    offset closes the last). A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def blocks(data: np.ndarray, offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Cut a column's bytes into ranges that split neither a short text nor a word.

    A range ends where a text ends or, inside a text longer than a block,
    right before a white-space byte; a word longer than a block stays whole.
    """
    start, total = 0, len(data)
    while start < total:
        stop = min(start + size, total)
        if stop < total:
            text_end = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            if text_end > start:
                stop = text_end
            else:
                gaps = np.flatnonzero(_BREAK[data[start + 1:stop]])
                if len(gaps):
                    stop = start + 1 + int(gaps[-1])
                else:
                    limit = int(offsets[np.searchsorted(offsets, start, "right")])
                    while stop < limit and not _BREAK[data[stop]]:
                        stop += 1
        yield start, stop
        start = stop


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, in order, and each text's first word
    (one more index closes the last text).

    A word is a longest run without white space; ASCII capitals count as
    small letters. Equal words have equal hashes; two different ones share a
    64-bit hash with a chance of about 1 in 10**19.
    """
    data, offsets = text_bytes(column)
    hashes, first = [], np.zeros(len(offsets), np.int64)
    seen = 0
    inner = offsets[1:-1]
    for start, stop in blocks(data, offsets):
        part = data[start:stop]
        solid = np.zeros(len(part) + 2, bool)
        np.logical_not(_BREAK[part], out=solid[1:-1])
        opens = solid[1:-1] & ~solid[:-2]
        closes = solid[1:-1] & ~solid[2:]
        cuts = inner[np.searchsorted(inner, start):np.searchsorted(inner, stop)] - start
        opens[cuts] = solid[cuts + 1]
        closes[cuts[cuts > 0] - 1] = solid[cuts[cuts > 0]]
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        hashes.append(span_hashes(_BYTE_VALUE[part], begin, end))
        low, high = np.searchsorted(offsets, start), np.searchsorted(offsets, stop)
        first[low:high] = seen + np.searchsorted(begin, offsets[low:high] - start)
        seen += len(begin)
    first[np.searchsorted(offsets, len(data)):] = seen
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), first


def text_slices(batches: Iterator[pa.RecordBatch], column: int, size: int,
                texts: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows, so that a slice holds about ``size`` bytes of
    text and at most ``texts`` rows: memory then follows neither the batch size
    nor the usual length of a text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        first = 0
        while first < len(batch):
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), first + texts, len(batch))
            yield batch.slice(first, last - first)
            first = last


def pack48(values: np.ndarray) -> bytes:
    """48-bit numbers in six bytes each."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpack48(parts: list[bytes]) -> np.ndarray:
    """The numbers of all packed parts, one after another."""
    raw = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 6)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :6] = raw
    return out.reshape(-1).view("<u8")


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts in a sorted array, and its length."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)
    return starts, np.diff(np.append(starts, len(values)))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of every range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)
