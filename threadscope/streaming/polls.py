"""Whole polls from listings that land in parts, in any order, late or twice.

A poll's rows are held in the stream's state until the poll is complete; then they
leave together, once. A poll is complete when every watched community has its first
ranks, when a closing mark says that no more of it will land, or when nothing of it
has landed for a while. Timers run on the time of arrival, so no row is ever too
late for the watermark, and a run over stored files ends by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import schemas
from ..operators.enrich import WATCHED, filter_communities
from ..sources.sinks import has_data

CLOSINGS = "poll_id BIGINT"
PATIENCE_SECONDS = 600

# A listing row in state: what orders it, and all of it as JSON.
_STATE = "held array<struct<community: string, hot_rank: int, id: string, listing: string>>, published boolean"
_WHOLE = "poll_id bigint, community string, profile boolean, listing string"


def close_polls(spark: SparkSession, polls: DataFrame, path: str) -> None:
    """Say that the given polls (``poll_id``) have landed whole. Each is closed once."""
    new = polls.select("poll_id").distinct()
    if has_data(spark, path):
        new = new.join(spark.read.schema(CLOSINGS).parquet(path), "poll_id", "left_anti")
    new.write.mode("append").parquet(path)


def whole_polls(listings: DataFrame, closings: DataFrame, watched: tuple[str, ...] = WATCHED, n: int = 10,
                patience_seconds: int = PATIENCE_SECONDS) -> DataFrame:
    """The watched communities' first ``n`` rows of each poll, as a stream in which
    all rows of a poll stand in one micro-batch.

    ``listings`` and ``closings`` (``poll_id``) are streams. Returns the listing
    columns and ``profile``: each community's first row comes once more with ``profile``
    true, as the sign that the poll saw this community. State holds at most ``n`` rows
    per community of an open poll and a mark for each published one, so a poll that
    lands again adds nothing. What lands after its poll was closed or given up is left out.
    """
    attributes = [name for name in listings.columns if name != "polled_at"]
    # JSON has no microseconds, so the time of the poll travels as a number.
    listing = F.to_json(F.struct(*attributes, F.unix_micros("polled_at").alias("polled_at")))
    rows = filter_communities(listings, watched).select("poll_id", "community", "hot_rank", "id", listing.alias("listing"))
    arriving = (rows.unionByName(closings.select("poll_id"), allowMissingColumns=True)
                .withColumn("arrived", F.current_timestamp()).withWatermark("arrived", "0 seconds"))
    whole = arriving.groupBy("poll_id").applyInPandasWithState(
        _holder(len(set(watched)), n, patience_seconds), _WHOLE, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    kinds = ", ".join(f"{f.name} {'bigint' if f.name == 'polled_at' else f.dataType.simpleString()}"
                      for f in schemas.LISTINGS)
    return (whole.withColumn("row", F.from_json("listing", kinds))
            .select("poll_id", "community", "profile", *[(F.timestamp_micros("row.polled_at") if name == "polled_at" else
                                               F.col(f"row.{name}")).alias(name)
                                              for name in schemas.LISTINGS.names if name not in ("poll_id", "community")]))


def _holder(communities: int, n: int, patience_seconds: int):
    def hold(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held, published = state.get if state.exists else ([], False)
        if published:
            return
        closed = state.hasTimedOut
        first: dict[str, list[tuple]] = {}
        for row in {tuple(row) for row in held}:
            first.setdefault(row[0], []).append(row)
        for part in [] if closed else parts:
            closed |= bool(part["community"].isna().any())
            # Landing copies of a row are equal in every column.
            for name, group in part.dropna(subset="community").groupby("community"):
                rows = zip(group["community"], group["hot_rank"].astype(int), group["id"], group["listing"], strict=True)
                first[name] = sorted({*first.get(name, []), *rows}, key=lambda row: (row[1], row[2] or ""))[:n]
        ranks = [{row[1] for row in rows} for rows in first.values()]
        if closed or (len(ranks) == communities and all(set(range(1, n + 1)) <= found for found in ranks)):
            state.update(([], True))
            out = [(key[0], name, profile, row[3]) for name, rows in first.items()
                   for profile, row in [(True, rows[0]), *((False, row) for row in rows)]]
            yield pd.DataFrame(out, columns=["poll_id", "community", "profile", "listing"])
        else:
            state.update(([row for rows in first.values() for row in rows], False))
            state.setTimeoutTimestamp(state.getCurrentProcessingTimeMs() + 1000 * patience_seconds)

    return hold
