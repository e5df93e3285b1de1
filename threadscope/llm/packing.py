"""Packing token arrays into fixed-length training sequences.

Documents are cut into full sequences plus one remainder. How remainders share
sequences is a cutting-stock problem over the histogram of their lengths: a
linear program over patterns (which lengths fill one sequence), whose patterns
come from a knapsack priced by the program's dual values. The histogram has a
fixed number of classes, so the program's size does not follow the corpus.
Spark then deals the ranked remainders of each class out to the patterns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from threadscope.session import cut_lineage

CLASSES = 256


def price_pattern(values: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable pattern: how often each size 1, 2, ... enters one
    sequence, by dynamic programming over the room used."""
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        sizes = min(room, len(values))
        gains = best[room - 1::-1][:sizes] + values[:sizes]
        top = int(gains.argmax())
        if gains[top] > best[room - 1] + 1e-12:
            best[room], choice[room] = gains[top], top + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(values), np.int64), capacity
    while room:
        if choice[room]:
            pattern[choice[room] - 1] += 1
            room -= choice[room]
        else:
            room -= 1
    return pattern, float(best[capacity])


def solve_patterns(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences use each, covering ``demand`` exactly.

    ``demand[i]`` pieces have size i + 1. Column generation goes on until no pattern
    is worth its sequence, or until patterns only trade places: as many rounds as there
    are sizes have not made the plan shorter. What rounding down leaves over is placed
    largest first.
    """
    sizes = np.flatnonzero(demand)
    plan: list[tuple[np.ndarray, int]] = []
    left = demand.copy()
    if len(sizes):
        wanted = demand[sizes].astype(float)
        per = capacity // (sizes + 1)
        columns = np.diag(per).astype(float)
        inverse = np.diag(1.0 / per)
        shortest, still = np.inf, 0
        while still <= len(sizes):
            duals = inverse.sum(0)
            length = float(duals @ wanted)
            still = 0 if length < shortest * (1 - 1e-12) else still + 1
            shortest = min(shortest, length)
            values = np.zeros(len(demand))
            values[sizes] = duals
            pattern, worth = price_pattern(values, capacity)
            if worth <= 1 + 1e-9:
                break
            column = pattern[sizes].astype(float)
            direction, used = inverse @ column, inverse @ wanted
            ratio = np.where(direction > 1e-9, used / np.maximum(direction, 1e-9), np.inf)
            out = int(ratio.argmin())
            columns[:, out] = column
            row = inverse[out] / direction[out]
            inverse -= np.outer(direction, row)
            inverse[out] = row
        copies = np.floor(np.linalg.solve(columns, wanted) + 1e-6).astype(np.int64)
        for column, times in zip(columns.T.astype(np.int64), copies.tolist(), strict=True):
            pattern = np.zeros_like(demand)
            pattern[sizes] = column
            fits = left[pattern > 0] // pattern[pattern > 0]
            times = min(times, int(fits.min()))
            if times > 0:
                plan.append((pattern, times))
                left = left - times * pattern
    room: list[int] = []
    held: list[np.ndarray] = []
    for size in np.repeat(np.arange(len(left)), left)[::-1].tolist():
        fitting = [i for i, free in enumerate(room) if free > size]
        if fitting:
            at = min(fitting, key=room.__getitem__)
        else:
            at = len(room)
            room.append(capacity)
            held.append(np.zeros_like(demand))
        room[at] -= size + 1
        held[at][size] += 1
    return plan + [(pattern, 1) for pattern in held]


def slots(plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """For every class the runs of ranks that each pattern takes: (class, first
    rank, end rank, pieces per sequence, first sequence)."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in plan:
        for size in np.flatnonzero(pattern).tolist():
            first = taken.get(size, 0)
            taken[size] = first + int(pattern[size]) * times
            rows.append((size + 1, first, taken[size], int(pattern[size]), sequence))
        sequence += times
    return rows


def cut_pieces(documents: DataFrame, ids: Column, capacity: int, *keep: str) -> DataFrame:
    """One row per piece: the ``keep`` columns, ``start``, ``length``,
    ``ids_crc32`` and ``doc_tokens``. Only the last piece of a document is
    shorter than ``capacity``."""
    total = F.col("doc_tokens")
    cut = F.transform(
        F.sequence(F.lit(0).cast("long"), total - 1, F.lit(capacity).cast("long")),
        lambda at: F.struct(
            at.alias("start"), F.least(total - at, F.lit(capacity)).alias("length"),
            F.crc32(F.substring(F.col("_ids"), (4 * at + 1).cast("int"), F.lit(4 * capacity))).alias("ids_crc32")))
    return (documents.select(*keep, ids.alias("_ids"))
            .withColumn("doc_tokens", (F.octet_length("_ids") / 4).cast("long"))
            .select(*keep, "doc_tokens", F.inline(F.when(total > 0, cut))))


def pack_sequences(documents: DataFrame, id_column: str, ids: Column, capacity: int = 2048) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``capacity``.

    ``ids`` holds packed 32-bit token ids. Returns one row per piece with
    ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``; the pieces of a sequence follow each other
    without a gap from offset 0. Null or repeated document ids are packed like
    any others; a document without ids has no piece, an empty table no row.
    """
    spark = documents.sparkSession
    grain = max(1, capacity // CLASSES)
    classes = -(-capacity // grain)
    pieces = cut_pieces(documents.select(F.col(id_column).alias("doc_id"), ids.alias("_packed")),
                        F.col("_packed"), capacity, "doc_id")
    # Written once: ranks below refer to the order of rows in these files.
    pieces = cut_lineage(pieces.select(
        "*", F.ceil(F.col("length") / grain).cast("int").alias("size"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    counts = cut_lineage(pieces.groupBy("part", "size").agg(F.count("*").alias("n")))
    demand = np.zeros(classes, np.int64)
    for size, n in counts.groupBy("size").agg(F.sum("n")).collect():  # at most one row a class
        demand[size - 1] = n
    plan = slots(solve_patterns(demand, capacity // grain))
    runs = spark.createDataFrame(
        plan, "size int, first_rank long, end_rank long, per_sequence long, first_sequence long")
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = (pieces.withColumn("nth", F.row_number().over(Window.partitionBy("part", "size").orderBy("row")))
              .join(before, ["part", "size"])
              .withColumn("rank", F.col("before") + F.col("nth") - 1))
    in_run = ((ranked["size"] == runs["size"]) & (ranked["rank"] >= runs["first_rank"])
              & (ranked["rank"] < runs["end_rank"]))
    # A plan has at most a few patterns per length class, whatever the corpus.
    placed = ranked.join(F.broadcast(runs), in_run).withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence"))
    inside = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))
