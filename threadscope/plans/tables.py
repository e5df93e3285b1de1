"""Shared loading for jobs."""

from pyspark.sql import DataFrame, SparkSession

from ..sources.landing import read_table


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
