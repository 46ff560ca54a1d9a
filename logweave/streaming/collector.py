"""Log events straight from collector agents, as a streaming source.

An agent numbers its events from 0 and hands them over on request. The source keeps
the next number of each agent as its offset, so the checkpoint of a query says what
was read, and a restart asks for exactly the rest. Requests are small and made by the
tasks, many of them by each task, so that starting tasks costs little. Nothing passes
through the driver but the numbers.

How an agent is asked is up to a client, a class named by the option ``client`` as
``module:Class``. It is made from the source's options and has

* ``counts()``: the number of events that each agent has by now, and
* ``fetch(agent, first, count)``: those events as an Arrow table.

:class:`SpoolClient` reads agents that keep their events in a spool folder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import import_module

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from logweave.session import ship_package

COLUMNS = pa.schema([("record_id", pa.int64()), ("arrival_ts", pa.timestamp("us", "UTC")), ("source", pa.string()), ("body", pa.binary())])


class SpoolClient:
    """Agents that keep their events as Parquet files ``<path>/agent=<name>/segment=<k>/``,
    segment k holding the events numbered from k * ``segment_events`` on in the column n."""

    def __init__(self, options: dict[str, str]):
        from pyarrow import fs

        path = re.sub("^file:/+", "/", options["path"])
        self.files, self.path = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
        self.size = int(options.get("segment_events", "1000"))

    def _folders(self, path: str, key: str) -> dict[str, str]:
        from pyarrow import fs

        found = self.files.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return {f.base_name.removeprefix(f"{key}="): f.path for f in found if f.base_name.startswith(f"{key}=")}

    def counts(self) -> dict[str, int]:
        from pyarrow import dataset

        counts = {}
        for agent, path in self._folders(self.path, "agent").items():
            segments = self._folders(path, "segment")
            last = max(segments, key=int)
            counts[agent] = int(last) * self.size + dataset.dataset(segments[last], filesystem=self.files, format="parquet").count_rows()
        return counts

    def fetch(self, agent: str, first: int, count: int) -> pa.Table:
        from pyarrow import dataset

        last = first + count - 1
        parts = []
        for segment in range(first // self.size, last // self.size + 1):
            rows = dataset.dataset(f"{self.path}/agent={agent}/segment={segment}", filesystem=self.files, format="parquet")
            parts.append(rows.to_table(filter=(dataset.field("n") >= first) & (dataset.field("n") <= last)))
        return pa.concat_tables(parts)


class Run(InputPartition):
    """A run of one agent's events, which one task asks for in small requests."""

    def __init__(self, agent: str, first: int, count: int):
        self.agent, self.first, self.count = agent, first, count


class CollectorReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        module, name = options.get("client", f"{__name__}:SpoolClient").split(":")
        self.client = getattr(import_module(module), name)(options)
        self.most = int(options.get("request_events", "1000"))
        self.run = self.most * int(options.get("task_requests", "50"))

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.client.counts()

    def partitions(self, start: dict, end: dict) -> list[Run]:
        runs = ((agent, first, min(self.run, last - first)) for agent, last in sorted(end.items()) for first in range(start.get(agent, 0), last, self.run))
        return [Run(*run) for run in runs]

    def read(self, partition: Run) -> Iterator[pa.RecordBatch]:
        last = partition.first + partition.count
        for first in range(partition.first, last, self.most):
            count = min(self.most, last - first)
            rows = self.client.fetch(partition.agent, first, count)
            if len(rows) != count:
                raise RuntimeError(f"{partition.agent} gave {len(rows)} of {count} events from {first}")
            yield from rows.select(COLUMNS.names).cast(COLUMNS).to_batches()


class CollectorEvents(DataSource):
    """Options: ``client`` and its own ones, ``request_events``, the most events that an
    agent is asked for at once, and ``task_requests``, the most requests of one task."""

    @classmethod
    def name(cls) -> str:
        return "collector_events"

    def schema(self) -> str:
        return "record_id bigint, arrival_ts timestamp, source string, body binary"

    def streamReader(self, schema) -> CollectorReader:
        return CollectorReader(dict(self.options))


def collector_stream(spark: SparkSession, **options: str) -> DataFrame:
    """Events of all agents as a stream, with the columns that the source declares."""
    ship_package(spark)
    spark.dataSource.register(CollectorEvents)
    return spark.readStream.format("collector_events").options(**options).load()
