"""Operators over the message log (both topics as landed).

A record is identified by (topic, partition, offset); landing copies of a
record are identical and count once. A resend of the same payload at another
offset is a separate record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from .. import schemas
from ..functions.messages import (decoded_profiles, decoded_submissions, mended_payload, one_object,
                                  payload_text)
from ..functions.timeutil import (MICROS_PER_SECOND, seconds_between, truncate_micros,
                                  utc_day, utc_hour_start)
from .ordered import blocked_gap_sessions, blocked_lag, blocked_running_max

RECORD_KEY = ["topic", "partition", "offset"]

# Rows of one ordered block scan; sized so a block fits one task comfortably.
OFFSET_BLOCK = 1 << 17
TIME_BLOCK_MICROS = 3_600 * MICROS_PER_SECOND


def topic_records(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(topic))


def distinct_records(messages: DataFrame, *columns: str) -> DataFrame:
    """One row per (topic, partition, offset), keeping ``columns`` (all when
    none are named). Rows equal in those three are identical copies, so a
    hash-based ``distinct`` over the kept columns removes them."""
    if columns:
        messages = messages.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return messages.distinct()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every submissions-topic record decoded into the eleven-field record,
    with partition, offset and timestamp; no record is dropped."""
    records = distinct_records(topic_records(messages, schemas.SUBMISSION_TOPIC))
    return decoded_submissions(records)


def decode_profiles(messages: DataFrame) -> DataFrame:
    """Every profile-topic record decoded into the eight-field profile record."""
    records = distinct_records(topic_records(messages, schemas.PROFILE_TOPIC))
    return decoded_profiles(records)


def read_from_offsets(messages: DataFrame, topic: str = schemas.SUBMISSION_TOPIC,
                      starting: str | dict[int, str | int] = "earliest") -> DataFrame:
    """Records of ``topic`` at or after each partition's starting offset.

    ``starting`` is 'earliest', 'latest' (nothing already stored) or a map of
    partition to one of these or to a first offset; partitions not in the map
    start at the earliest.
    """
    records = distinct_records(topic_records(messages, topic))
    if starting == "latest":
        return records.limit(0)
    if isinstance(starting, dict) and starting:
        named = {"earliest": 0, "latest": 2 ** 63 - 1}
        start = F.coalesce(
            F.element_at(F.create_map(*[x for p, o in starting.items()
                                        for x in (F.lit(int(p)), F.lit(named.get(o, o)).cast("bigint"))]),
                         F.col("partition")),
            F.lit(0).cast("bigint"))
        records = records.where(F.col("offset") >= start)
    return records.select("topic", "partition", "offset", "timestamp", "value")


def dedup_messages(messages: DataFrame, window_seconds: int = 30) -> DataFrame:
    """Drop resends: a record whose byte-identical payload was already sent
    at most ``window_seconds`` earlier. Records are ordered by timestamp,
    partition and offset; null payloads are always kept."""
    records = distinct_records(topic_records(messages, schemas.SUBMISSION_TOPIC))
    # Equal payloads are found by their digest: whole payloads make costly keys.
    valued = records.where(F.col("value").isNotNull()).withColumn("_digest", F.unhex(F.sha2("value", 256)))
    with_prev = blocked_lag(valued, ["_digest"], truncate_micros(F.col("timestamp"), TIME_BLOCK_MICROS),
                            ["timestamp", "partition", "offset"], "timestamp", "_prev_ts")
    kept = with_prev.where(
        F.col("_prev_ts").isNull()
        | (F.unix_micros("timestamp") - F.unix_micros("_prev_ts") > window_seconds * MICROS_PER_SECOND)
    ).drop("_prev_ts", "_digest")
    kept = kept.unionByName(records.where(F.col("value").isNull()))
    out = decoded_submissions(kept)
    return out.select("partition", "offset", "timestamp", *schemas.SUBMISSION_FIELDS)


def late_messages(messages: DataFrame, threshold_seconds: float = 60.0,
                  block_rows: int = OFFSET_BLOCK) -> DataFrame:
    """Records more than ``threshold_seconds`` older than some record at a
    smaller offset of the same topic partition."""
    records = distinct_records(messages, "timestamp")
    scanned = blocked_running_max(records, ["topic", "partition"],
                                  F.floor(F.col("offset") / block_rows), ["offset"],
                                  "timestamp", "prior_max_timestamp", inclusive=False)
    return (scanned
            .withColumn("lateness_s", seconds_between(F.col("prior_max_timestamp"), F.col("timestamp")))
            .where(F.col("lateness_s") > threshold_seconds)
            .select("topic", "partition", "offset", "timestamp", "prior_max_timestamp",
                    F.col("lateness_s").cast("double").alias("lateness_s")))


def _null_count(cols: list[str]):
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def decode_quality_hourly(messages: DataFrame) -> DataFrame:
    """Per topic and UTC hour: records decoding fully, partly or not at all."""
    records = distinct_records(messages)
    subs = decoded_submissions(topic_records(records, schemas.SUBMISSION_TOPIC), keep=("topic",))
    subs = subs.select("topic", "timestamp",
                       _null_count(schemas.SUBMISSION_FIELDS).alias("nulls"),
                       F.lit(len(schemas.SUBMISSION_FIELDS)).alias("fields"))
    profs = decoded_profiles(topic_records(records, schemas.PROFILE_TOPIC), keep=("topic", "timestamp"))
    profs = profs.select("topic", "timestamp",
                         _null_count(schemas.PROFILE_FIELDS).alias("nulls"),
                         F.lit(len(schemas.PROFILE_FIELDS)).alias("fields"))
    both = subs.unionByName(profs)
    return (both.groupBy("topic", utc_hour_start(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("nulls") == 0, 1)).alias("full"),
                 F.count(F.when((F.col("nulls") > 0) & (F.col("nulls") < F.col("fields")), 1)).alias("partial"),
                 F.count(F.when(F.col("nulls") == F.col("fields"), 1)).alias("unparsed")))


def unknown_fields(messages: DataFrame) -> DataFrame:
    """Top-level payload names that a topic's fixed schema does not declare."""
    records = distinct_records(messages).where(F.col("topic").isin(list(schemas.TOPIC_FIELDS)))
    declared = F.create_map(*[x for t, names in schemas.TOPIC_FIELDS.items()
                              for x in (F.lit(t), F.array(*[F.lit(n) for n in names]))])
    text = payload_text(F.col("value"))
    keys = F.when(one_object(text, T.StructType([T.StructField("id", T.BooleanType())])).isNotNull(),
                  F.json_object_keys(text))
    fields = (records
              .select("topic", "timestamp", F.array_distinct(keys).alias("keys"))
              .where(F.col("keys").isNotNull())
              .select("topic", "timestamp",
                      F.explode(F.array_except("keys", F.element_at(declared, F.col("topic")))).alias("field")))
    return (fields.groupBy("topic", "field")
            .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen")))


def message_size_stats(messages: DataFrame) -> DataFrame:
    """Per topic and UTC day: records, null payloads, total and largest bytes."""
    size = F.length(F.col("value"))
    return (distinct_records(messages)
            .groupBy("topic", utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                 F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
                 F.max(size).cast("int").alias("max_bytes")))


def producer_sessions(messages: DataFrame, gap_seconds: int = 300,
                      block_micros: int = TIME_BLOCK_MICROS) -> DataFrame:
    """Sender sessions per partition: a new session starts where the gap to
    the previous record's timestamp exceeds ``gap_seconds``."""
    records = distinct_records(topic_records(messages, schemas.SUBMISSION_TOPIC))
    decoded = (decoded_submissions(records).select("partition", "offset", "timestamp", "id")
               .withColumn("_t", F.unix_micros("timestamp")))
    tagged = blocked_gap_sessions(decoded, ["partition"], F.floor(F.col("_t") / block_micros),
                                  ["_t", "offset"], "_t", gap_seconds * MICROS_PER_SECOND, "_start")
    tagged = tagged.withColumn("session_start", F.timestamp_micros("_start"))
    return (tagged.groupBy("partition", "session_start")
            .agg(F.max("timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("records"),
                 F.count_distinct("id").alias("posts"))
            .select("partition", "session_start", "session_end", "records", "posts"))


def subscriber_growth(messages: DataFrame) -> DataFrame:
    """Per community and UTC day, the day's last reported subscriber count and
    its change since the previous day with a report."""
    profiles = (decode_profiles(messages)
                .where(F.col("name").isNotNull() & F.col("subscribers").isNotNull()))
    daily = (profiles.groupBy("name", utc_day(F.col("timestamp")).alias("day"))
             .agg(F.max_by("subscribers", F.struct("timestamp", "partition", "offset")).alias("subscribers")))
    w = Window.partitionBy("name").orderBy("day")
    return daily.withColumn("change", (F.col("subscribers") - F.lag("subscribers").over(w)).cast("bigint"))


PROFILE_CONTENT = ["description", "created_utc", "url", "nsfw", "rules"]


def profile_runs(profiles: DataFrame, block_micros: int = TIME_BLOCK_MICROS) -> DataFrame:
    """Collapse decoded profile records into runs of unchanged content.

    Returns (name, valid_from, content columns); one row per run, where a run
    starts at a name's first record and wherever content differs from the
    previous record's (nulls equal nulls).
    """
    p = (profiles.where(F.col("name").isNotNull())
         .withColumn("_content", F.struct(*PROFILE_CONTENT)))
    order = ["timestamp", "partition", "offset"]
    with_prev = blocked_lag(p, ["name"], truncate_micros(F.col("timestamp"), block_micros),
                            order, "_content", "_prev")
    changed = with_prev.where(F.col("_prev").isNull() | ~F.col("_content").eqNullSafe(F.col("_prev")))
    # The first record of a name has no previous record; a previous record whose
    # content struct is all-null is still a struct, so isNull only marks firsts.
    return changed.select("name", F.col("timestamp").alias("valid_from"), "partition", "offset",
                          *PROFILE_CONTENT)


def profile_versions(messages: DataFrame) -> DataFrame:
    """Validity-interval history of each community profile seen in profile
    messages: one row per run of unchanged content (subscriber counts are not
    content)."""
    runs = profile_runs(decode_profiles(messages))
    return number_versions(runs)


def number_versions(runs: DataFrame) -> DataFrame:
    """Number runs per name by start time and close each with the next one's start."""
    w = Window.partitionBy("name").orderBy("valid_from", "partition", "offset")
    return (runs.withColumn("version", F.row_number().over(w))
            .withColumn("valid_to", F.lead("valid_from").over(w))
            .select("name", "version", "valid_from", "valid_to", *PROFILE_CONTENT))


def repaired_submissions(messages: DataFrame) -> DataFrame:
    """Decoded submission records with the fields that mending recovers, and a
    ``status``: 'repaired' where a field was recovered, 'quarantined' where all
    are still null, else null. Mending fills null fields only. ``value`` is the
    original payload of quarantined records."""
    records = distinct_records(topic_records(messages, schemas.SUBMISSION_TOPIC))
    decoded = decoded_submissions(records, keep=("partition", "offset", "value"))
    gaps = F.greatest(*[F.col(c).isNull() for c in schemas.SUBMISSION_FIELDS])
    once = decoded.select("*", F.struct(*schemas.SUBMISSION_FIELDS).alias("_before"),
                          F.when(gaps, mended_payload(F.col("value"))).alias("_mended"))
    again = decoded_submissions(once.select("partition", "offset", "timestamp", "_before", F.col("value").alias("_original"),
                                            F.col("_mended").alias("value")),
                                keep=("partition", "offset", "_before", "_original"))
    filled = [F.coalesce(F.col("_before")[c], F.col(c)).alias(c) for c in schemas.SUBMISSION_FIELDS]
    recovered = F.greatest(*[F.col("_before")[c].isNull() & F.col(c).isNotNull() for c in schemas.SUBMISSION_FIELDS])
    out = again.select("partition", "offset", *filled, "timestamp", F.col("_original").alias("value"),
                       recovered.alias("_recovered"))
    empty = F.coalesce(*[F.col(c).cast("string") for c in schemas.SUBMISSION_FIELDS]).isNull()
    out = out.withColumn("status", F.when(F.col("_recovered"), "repaired").when(empty, "quarantined"))
    return out.withColumn("value", F.when(F.col("status") == "quarantined", F.col("value"))).drop("_recovered")
