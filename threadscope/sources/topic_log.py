"""A topic's landed records as a streaming source with one offset per log partition.

A stream over files remembers files. This source remembers positions, as a broker's
consumer does: where to start is asked once, when a stream first starts, and from
then on its checkpoint alone knows how far each partition has been read.

    spark.dataSource.register(TopicLog)
    spark.readStream.format("topic_log").options(topic="forum.submissions", starting="latest").load(folder)
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .. import schemas

# Offsets that one task reads.
RANGE = 1 << 18


class TopicLog(DataSource):
    """Options: ``path`` (a folder of Parquet files with the columns of ``messages``),
    ``topic``, and ``starting``: 'earliest' (default), 'latest', or a JSON object of
    partition to one of these or to an offset. A partition that the object lacks, or
    that has no record at the first start, is read whole.

    A partition's records have to land in order of offset; copies of a record may land
    at any time, and those of records already read are not read again.
    """

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self) -> StructType:
        return schemas.MESSAGES

    def streamReader(self, schema: StructType) -> TopicLogReader:
        return TopicLogReader(self.options["path"], self.options["topic"], self.options.get("starting", "earliest"))


@dataclass
class OffsetRange(InputPartition):
    """Offsets from ``first`` up to but without ``end`` of one log partition."""

    partition: int
    first: int
    end: int


class TopicLogReader(DataSourceStreamReader):
    def __init__(self, path: str, topic: str, starting: str) -> None:
        self.path, self.topic, self.starting = path, topic, starting
        self._ends: dict[str, int] = {}
        self._seen: set[str] = set()

    def initialOffset(self) -> dict:
        ends = self.latestOffset()
        asked = json.loads(self.starting) if self.starting.startswith("{") else dict.fromkeys(ends, self.starting)
        first = {partition: ends.get(partition, 0) if at == "latest" else 0 if at == "earliest" else int(at)
                 for partition, at in asked.items()}
        # A stream has to start somewhere, even in an empty log.
        return first or {"0": 0}

    def latestOffset(self) -> dict:
        """The end of each partition. Only files that are new since the last call are opened."""
        for file in ds.dataset(self.path, format="parquet").get_fragments():
            if file.path in self._seen:
                continue
            records = file.to_table(columns=["partition", "offset"], filter=ds.field("topic") == self.topic)
            for row in records.group_by("partition").aggregate([("offset", "max")]).to_pylist():
                name = str(row["partition"])
                self._ends[name] = max(self._ends.get(name, 0), row["offset_max"] + 1)
            self._seen.add(file.path)
        return dict(self._ends) or {"0": 0}

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        return [OffsetRange(int(name), first, min(first + RANGE, last)) for name, last in end.items()
                for first in range(start.get(name, 0), last, RANGE)]

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        columns, field = to_arrow_schema(schemas.MESSAGES), ds.field
        wanted = ((field("topic") == self.topic) & (field("partition") == partition.partition)
                  & (field("offset") >= partition.first) & (field("offset") < partition.end))
        for batch in ds.dataset(self.path, format="parquet").to_batches(columns=columns.names, filter=wanted):
            if len(batch):
                yield from pa.Table.from_batches([batch]).cast(columns).to_batches()
