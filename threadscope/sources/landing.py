"""Landed forum tables, always read with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table (listings, authors, comments, communities, rules,
    messages or stored_results) with its declared schema."""
    schema = schemas.LANDING[name]
    return spark.read.schema(schema).format(fmt).load(table_path(root, name))


def read_stream_table(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder (or a single landed file) as a file stream.

    A single file is watched through its folder with a file-name filter, so new
    files landing next to it with other names are not picked up.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
