"""Binary token files: one id array per file with compact document boundaries.

A file holds the ids of a run of documents, concatenated, at two bytes an id
where the vocabulary allows it. Where each document starts, and which document
it is, are two rising number sequences in Elias-Fano code: a few bits a document
instead of a 64-bit table, with any single boundary found by a select lookup.

Layout (integers little-endian): ``TOKRUN01``; one header of eight 64-bit
numbers (place of the file, documents, documents without an id, ids, bytes an
id, first document id, bytes of each coded sequence); both coded sequences; the
ids; one line feed, which Spark's text writer adds.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from threadscope.llm.text_arrays import text_slices

SLICE_BYTES = 1 << 22
# A file is closed once it has so many ids.
FILE_IDS = 1 << 25
_BYTES = 1 << 16
MAGIC = b"TOKRUN01"
_HEADER = 8


class EliasFano:
    """A non-decreasing sequence of whole numbers from 0.

    Low bits are stored as they are; the high part of the i-th number is the
    position of the i-th set bit less i. When the code is loaded, the byte that holds
    every ``STEP``-th set bit is noted, so a select reads a short stretch of bytes.
    """

    STEP = 256

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self._low_bits, self._low, self._high = count, low_bits, low, high
        # For each sampled bit its byte and the set bits before that byte.
        self._samples: list[tuple[int, int]] = []
        before = 0
        for at in range(0, len(high), _BYTES):
            ones = before + np.cumsum(np.bitwise_count(high[at:at + _BYTES]), dtype=np.int64)
            wanted = np.arange(len(self._samples) * self.STEP, min(int(ones[-1]), count), self.STEP)
            found = np.searchsorted(ones, wanted, "right")
            ahead = np.where(found > 0, ones[found - 1], before)
            self._samples += zip((at + found).tolist(), ahead.tolist(), strict=True)
            before = int(ones[-1])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        top = int(values[-1]) if count else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros((int(places[-1]) if count else 0) + 1, np.uint8)
        bits[places] = 1
        return cls(count, low_bits, low, np.packbits(bits, bitorder="little"))

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self._low_bits], "<i8")
        return head.tobytes() + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview) -> EliasFano:
        count, low_bits = np.frombuffer(data[:16], "<i8").tolist()
        middle = 16 + -(-count * low_bits // 8)
        return cls(count, low_bits, np.frombuffer(data[16:middle], np.uint8),
                   np.frombuffer(data[middle:], np.uint8))

    def select(self, index: int) -> int:
        """The number at ``index``."""
        byte, before = self._samples[index // self.STEP]
        while before + (ones := int(self._high[byte]).bit_count()) <= index:
            before, byte = before + ones, byte + 1
        bits = int(self._high[byte])
        for _ in range(index - before):
            bits &= bits - 1
        high = 8 * byte + (bits & -bits).bit_length() - 1 - index
        first = index * self._low_bits
        low = int.from_bytes(self._low[first // 8:(first + self._low_bits + 7) // 8].tobytes(), "little")
        return high << self._low_bits | low >> first % 8 & (1 << self._low_bits) - 1

    def all(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(self._high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self._low, count=self.count * self._low_bits, bitorder="little")
        low = bits.reshape(self.count, self._low_bits).astype(np.int64) @ (1 << np.arange(self._low_bits))
        return (high << self._low_bits) + low


class TokenRun:
    """One token file in memory: ``len(run)`` documents, ``run[i]`` ids."""

    def __init__(self, content: bytes):
        view = memoryview(content)
        if bytes(view[:8]) != MAGIC:
            raise ValueError("not a token file")
        (self.place, self.documents, self._unnamed, self.tokens, width, self._first_id,
         bounds, names) = np.frombuffer(view[8:8 + 8 * _HEADER], "<i8").tolist()
        at = 8 + 8 * _HEADER
        self._bounds = EliasFano.from_bytes(view[at:at + bounds])
        self._names = EliasFano.from_bytes(view[at + bounds:at + bounds + names])
        at += bounds + names
        self._ids = np.frombuffer(view[at:at + width * self.tokens], f"<u{width}")

    def __len__(self) -> int:
        return self.documents

    def __getitem__(self, index: int) -> np.ndarray:
        return self._ids[self.start(index):self.start(index + 1)]

    def start(self, index: int) -> int:
        """Where a document starts; the number of documents gives the end of the last."""
        return self._bounds.select(index)

    def document_ids(self) -> list[int | None]:
        return [None] * self._unnamed + (self._names.all() + self._first_id).tolist()

    def ids(self) -> np.ndarray:
        return self._ids


def _encode_run(place: int, names: list[int | None], packed: list[bytes]) -> bytes:
    """The bytes of one file; documents without an id come first."""
    ids = np.frombuffer(b"".join(packed), "<u4")
    counts = np.fromiter((len(p) // 4 for p in packed), np.int64, len(packed))
    known = np.array([n for n in names if n is not None], np.int64)
    first = int(known[0]) if len(known) else 0
    bounds = EliasFano.encode(np.append(0, np.cumsum(counts))).to_bytes()
    coded = EliasFano.encode(known - first).to_bytes()
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    head = np.array([place, len(names), len(names) - len(known), len(ids), width, first,
                     len(bounds), len(coded)], "<i8")
    return b"".join([MAGIC, head.tobytes(), bounds, coded, ids.astype(f"<u{width}").tobytes()])


def write_token_files(documents: DataFrame, id_column: str, tokenize: Callable[[pa.Array], pa.Array],
                      text_column: str, path: str, file_ids: int = FILE_IDS) -> None:
    """Write all documents' ids to ``path``, in ascending order of their ids.

    ``tokenize`` maps an Arrow column of texts to packed ids; it gets slices of
    bounded size. Texts are sorted before they are tokenized, so each is encoded
    once. Documents without an id come
    first; equal ids keep the input's order, which also lets one id that many
    rows share spread over files. Each partition gives one file.
    """
    ordered = (documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                                F.monotonically_increasing_id().alias("row"))
               .repartitionByRange(F.col("doc_id").asc_nulls_first(), "row")
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "row")
               .select("doc_id", "text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[int | None] = []
        packed: list[bytes] = []
        place, size = TaskContext.get().partitionId() << 32, 0
        for batch in text_slices(batches, 1, SLICE_BYTES):
            for name, ids in zip(batch.column(0).to_pylist(), tokenize(batch.column(1)).to_pylist(), strict=True):
                names.append(name)
                packed.append(ids)
                size += len(ids) // 4
                if size >= file_ids:
                    yield file_of(place, names, packed)
                    names, packed, place, size = [], [], place + 1, 0
        if names:
            yield file_of(place, names, packed)

    def file_of(place: int, names: list[int | None], packed: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([_encode_run(place, names, packed)], pa.binary())], ["content"])

    # The cast keeps bytes as they are; the text writer copies them to any
    # storage that Spark reaches, each row to a file of its own.
    (ordered.mapInArrow(runs, "content binary").selectExpr("cast(content as string)")
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document, from the files alone: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [np.frombuffer(v.as_buffer(), "<i8", _HEADER, 8) for v in batch.column(0) if len(v.as_buffer())]
            yield pa.RecordBatch.from_arrays([pa.array([int(h[0]) for h in heads], pa.int64()),
                                              pa.array([int(h[3]) for h in heads], pa.int64())], ["place", "tokens"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                if not len(value.as_buffer()):
                    continue
                run = TokenRun(value.as_buffer())
                starts, ids = np.array([run.start(i) for i in range(len(run) + 1)]), run.ids()
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in itertools.pairwise(starts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(run), run.place)), pa.array(run.document_ids(), pa.int64()),
                     pa.array(starts[:-1]), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                    ["place", "doc_id", "inside", "n_tokens", "ids_crc32"])

    # One row a file: its ids start after those of all files before it.
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.mapInArrow(sizes, "place long, tokens long").select(
        "place", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    return (files.mapInArrow(entries, "place long, doc_id long, inside long, n_tokens long, ids_crc32 long")
            .join(bases, "place")
            .select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
