"""Landed tables kept in buckets by one key.

A job that joins or groups by the key finds a bucketed table already dealt, and
shuffles only the other side. The layout pays where a table is read more often than
it lands. The folder's name says how it is bucketed, so every session can open it
without a metastore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, types as T

from .sinks import child_names


def land_bucketed(rows: DataFrame, path: str, key: str, buckets: int = 200) -> None:
    """Write ``rows`` below ``path`` in ``buckets`` files' worth of buckets by ``key``.
    Sized well, a bucket fits one task; one shuffle at landing replaces one per job."""
    name = _name()
    (rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", f"{path}/{key}-{buckets}").saveAsTable(name))
    # Only the session's note of the table goes; the files stay where they were written.
    rows.sparkSession.sql(f"DROP TABLE {name}")


def open_bucketed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The bucketed table below ``path``."""
    [layout] = [name for name in child_names(spark, path) if not name.startswith(("_", "."))]
    key, _, buckets = layout.rpartition("-")
    name = _name()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
              f"INTO {int(buckets)} BUCKETS LOCATION '{path}/{layout}'")
    return spark.table(name)


def _name() -> str:
    return f"bucketed_{uuid.uuid4().hex}"
