"""The Web API as a Spark data source.

After ``register(spark, transport)``, pages are read like any other format::

    spark.read.format("api_pages").option("source", "history_pages") \\
        .option("workspace", "acme").option("channels", "C1,C2").load()

Every pull (a channel, or a workspace's listing) is an input partition of its own
and follows its cursors page by page. Pulls of many workspaces at once, and interrupted ones,
start from a table of targets with ``fetch.fetch_pages`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from chatframes.sources.fetch import ENDPOINTS, LANDED_SCHEMA, Request, Response, walk_target

FORMAT = "api_pages"
_COLUMNS = [c.split()[0] for c in LANDED_SCHEMA.split(", ")]


@dataclass
class Pull(InputPartition):
    source: str
    workspace: str
    channel_id: str


class PullReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport: Callable[[Request], Response]):
        self.source, self.workspace = options.get("source", "history_pages"), options.get("workspace")
        if self.source not in ENDPOINTS or not self.workspace:
            raise ValueError(f"The options need a workspace, and a source among {', '.join(ENDPOINTS)}")
        self.channels = [c.strip() for c in options.get("channels", "").split(",") if c.strip()] or [""]
        if (self.channels == [""]) == (self.source in ("history_pages", "legacy_pages")):
            raise ValueError("Histories need the option channels, and listings don't take it")
        self.limits = {name: int(options[key]) for key, name in (
            ("maxpages", "max_pages"), ("maxretries", "max_retries")) if key in options}
        self.transport = transport

    def partitions(self) -> list[Pull]:
        return [Pull(self.source, self.workspace, c) for c in dict.fromkeys(self.channels)]

    def read(self, partition: Pull) -> Iterator[tuple]:
        for row in walk_target(self.transport, partition.source, partition.workspace, partition.channel_id, **self.limits):
            yield tuple(row[c] for c in _COLUMNS)


def register(spark: SparkSession, transport: Callable[[Request], Response]) -> None:
    """Make the format ``api_pages`` known to the session, with the transport that its tasks use."""
    class ApiPages(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return LANDED_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return PullReader({k.lower(): v for k, v in self.options.items()}, transport)

    spark.dataSource.register(ApiPages)
