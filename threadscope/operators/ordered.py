"""Ordered scans (previous row, running maximum) that split hot keys.

A window partitioned only by a key puts every row of that key in one task; a
single topic partition or a busy community would then be processed serially.
These helpers cut each key's ordered sequence into blocks of a monotone block
column (an offset range or a time bucket): the window runs per (key, block),
and a small per-block summary carries the state across block boundaries. The
summary has one row per block, so its own window is cheap at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _cols(names):
    return [F.col(n) for n in names]


def blocked_lag(df: DataFrame, keys: list[str], block: Column, order: list[str],
                value: str, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same ``keys`` in
    ``order`` (null on the first row). ``block`` must not decrease along
    ``order`` within a key, and ``order`` must be unique within a key."""
    b = "_blk"
    df = df.withColumn(b, block)
    w = Window.partitionBy(*keys, b).orderBy(*_cols(order))
    within = (df.withColumn("_rn", F.row_number().over(w))
                .withColumn("_lag", F.lag(value).over(w)))
    ends = (df.groupBy(*keys, b)
              .agg(F.max_by(F.col(value), F.struct(*_cols(order))).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(b)
    carry = ends.withColumn("_carry", F.lag("_last").over(wb)).drop("_last")
    return (within.join(carry, on=[*keys, b], how="left")
                  .withColumn(out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")))
                  .drop(b, "_rn", "_lag", "_carry"))


def blocked_running_max(df: DataFrame, keys: list[str], block: Column, order: list[str],
                        value: str, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same ``keys`` up to
    (``inclusive``) or strictly before the current row in ``order``."""
    b = "_blk"
    df = df.withColumn(b, block)
    end = Window.currentRow if inclusive else -1
    w = (Window.partitionBy(*keys, b).orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, end))
    within = df.withColumn("_in", F.max(value).over(w))
    maxima = df.groupBy(*keys, b).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.withColumn("_carry", F.max("_bmax").over(wb)).drop("_bmax")
    return (within.join(carry, on=[*keys, b], how="left")
                  .withColumn(out, F.greatest(F.col("_in"), F.col("_carry")))
                  .drop(b, "_in", "_carry"))


def blocked_gap_sessions(df: DataFrame, keys: list[str], block: Column, order: list[str],
                         time_col: str, gap: int, out: str, strict: bool = True) -> DataFrame:
    """Add ``out`` = the start time of the session holding each row.

    Rows of the same ``keys`` ordered by ``order`` (whose first column is
    ``time_col``, numeric) form sessions; a new session starts at a key's
    first row and wherever the step from the previous row's ``time_col``
    exceeds ``gap`` (``strict``) or reaches it (not ``strict``).

    One pass: within each (key, block) the previous time and the latest
    in-block start are found by one window; a per-block summary (first and
    last time, latest in-block start) then decides whether each block's
    first row starts a session and carries the latest start across blocks.
    """
    b = "_blk"
    t = F.col(time_col)
    df = df.withColumn(b, block)
    w = Window.partitionBy(*keys, b).orderBy(*_cols(order))

    def is_start(step):
        return step > gap if strict else step >= gap

    within = df.withColumn("_prev", F.lag(time_col).over(w))
    within = within.withColumn("_inner", F.when(F.col("_prev").isNotNull() & is_start(t - F.col("_prev")), t))
    within = within.withColumn("_inmax", F.max("_inner").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = (within.groupBy(*keys, b)
               .agg(F.min_by(t, F.struct(*_cols(order))).alias("_first"),
                    F.max_by(t, F.struct(*_cols(order))).alias("_last"),
                    F.max("_inner").alias("_bmax")))
    wb = Window.partitionBy(*keys).orderBy(b)
    prev_last = F.lag("_last").over(wb)
    first_start = F.when(prev_last.isNull() | is_start(F.col("_first") - prev_last), F.col("_first"))
    summary = summary.withColumn("_fstart", first_start)
    summary = summary.withColumn("_bbest", F.greatest("_fstart", "_bmax"))
    summary = summary.withColumn(
        "_carry", F.max("_bbest").over(wb.rowsBetween(Window.unboundedPreceding, -1)))
    joined = within.join(summary.select(*keys, b, "_fstart", "_carry"), on=[*keys, b], how="left")
    return (joined.withColumn(out, F.coalesce(F.col("_inmax"), F.col("_fstart"), F.col("_carry")))
            .drop(b, "_prev", "_inner", "_inmax", "_fstart", "_carry"))
