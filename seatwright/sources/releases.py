"""Atomic publishing of result tables as versioned releases.

Each publish attempt writes its tables to a new numbered directory, records which earlier directories hold the
unchanged tables, and writes a commit marker last::

    <location>/0000000007-3f9c01ab/sol_alunos/
    <location>/0000000007-3f9c01ab/sol_turmas/
    <location>/0000000007-3f9c01ab/_CARRIED
    <location>/0000000007-3f9c01ab/_PUBLISHED

Readers use the highest-numbered committed directory, so a partial write is never visible and needs no cleanup.
Nothing is renamed or deleted, which suits object stores. Only one job at a time may publish to a location.

``<location>/_DATABASES/`` lists the catalog databases whose views are updated on every release.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from uuid import uuid4
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatwright.errors import InvalidInput
from seatwright.session import run_concurrently
from seatwright.sources.files import HadoopFolder
from seatwright.sources.views import quote_identifier, switch_views

log = logging.getLogger(__name__)

DataFrameSource = DataFrame | Callable[[], DataFrame]

_PUBLISHED_MARKER = "_PUBLISHED"
_CARRIED_OVER_MARKER = "_CARRIED"
_DATABASES_MARKER = "_DATABASES"
_RELEASE_NAME_PATTERN = re.compile(r"(\d{10})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Release:
    """A snapshot of the tables at a location. Tables listed in ``schemas`` are read without schema inference."""

    spark: SparkSession
    number: int
    path: str
    schemas: Mapping[str, StructType] = field(default_factory=dict, compare=False)

    @cached_property
    def holders(self) -> dict[str, str]:
        """Map each table to the name of the release directory that contains its data."""
        folder = HadoopFolder(self.spark, self.path)
        names = folder.names()
        carried_over = (
            json.loads(folder.read_text(_CARRIED_OVER_MARKER))
            if _CARRIED_OVER_MARKER in names
            else {}
        )
        return carried_over | {
            name: posixpath.basename(self.path)
            for name in names
            if name not in (_PUBLISHED_MARKER, _CARRIED_OVER_MARKER)
        }

    def tables(self) -> list[str]:
        return sorted(self.holders)

    def wrote(self, table: str) -> bool:
        """Return True if this release wrote the table, or False if it is carried over or absent."""
        return self.holders.get(table) == posixpath.basename(self.path)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.load(
            self._table_path(table), "parquet", self.schemas.get(table)
        )

    def expose(self, database: str | None = None) -> None:
        """Register each table as a persistent view in ``database``, or as a temporary view if none is given.

        All persistent views of a location switch to this release atomically.
        """
        table_uris = {
            table: HadoopFolder(self.spark, self._table_path(table)).uri
            for table in self.tables()
        }
        if database:
            location = HadoopFolder(self.spark, posixpath.dirname(self.path)).uri
            switch_views(
                self.spark,
                database,
                f"release_{crc32(location.encode()):08x}",
                table_uris,
            )
            return
        for table, uri in table_uris.items():
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(table)} AS SELECT * FROM parquet.{quote_identifier(uri)}"
            )

    def _table_path(self, table: str) -> str:
        return f"{posixpath.dirname(self.path)}/{self.holders[table]}/{table}"


class ReleaseStore:
    """Manages the releases at one location. ``options`` go to the Parquet writer, which defaults to Zstandard."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        options: Mapping[str, str | int] | None = None,
    ):
        self.spark = spark
        self._folder = HadoopFolder(spark, location)
        self._options = {"compression": "zstd", **(options or {})}
        self.location = self._folder.path

    def history(self) -> Iterator[Release]:
        """Yield the committed releases, newest first."""
        for name in reversed(self._folder.names()):
            match = _RELEASE_NAME_PATTERN.fullmatch(name)
            if match and self._folder.contains(f"{name}/{_PUBLISHED_MARKER}"):
                yield Release(self.spark, int(match[1]), f"{self.location}/{name}")

    def current(self) -> Release | None:
        return next(self.history(), None)

    def tables(self) -> set[str]:
        """Return the table names in the current release."""
        current = self.current()
        return set(current.holders) if current else set()

    def publish(self, tables: Mapping[str, DataFrameSource]) -> Release:
        """Atomically replace ``tables``, including empty ones. The location's other tables are carried over."""
        previous = self.current()
        previous_dirs, previous_number = (
            (previous.holders, previous.number) if previous else ({}, 0)
        )
        release = self.append(
            tables,
            previous_number + 1,
            {
                table: previous_dirs[table]
                for table in previous_dirs
                if table not in tables
            },
        )
        for database in HadoopFolder(
            self.spark, f"{self.location}/{_DATABASES_MARKER}"
        ).names():
            if self.spark.catalog.databaseExists(database):
                release.expose(database)
            else:
                log.warning(
                    "this catalog has no database %s, so its views still show an earlier release",
                    database,
                )
        return release

    def follow_in(self, database: str) -> None:
        """Create a persistent view of each table in ``database`` and register it for updates on later releases."""
        if not self.spark.catalog.databaseExists(database):
            raise InvalidInput(f"the catalog has no database {database}")
        if not self._folder.contains(f"{_DATABASES_MARKER}/{database}"):
            self._folder.create(f"{_DATABASES_MARKER}/{database}")
        if current := self.current():
            current.expose(database)

    def append(
        self,
        tables: Mapping[str, DataFrameSource],
        release_number: int,
        carried_over: Mapping[str, str] | None = None,
    ) -> Release:
        """Commit a release containing only ``tables`` and those ``carried_over`` from the named directories.

        Tables are written concurrently. A table passed as a callable is also built concurrently with the others.
        """
        name = f"{release_number:010d}-{uuid4().hex[:8]}"
        path = f"{self.location}/{name}"
        schemas = run_concurrently(
            self.spark,
            *(partial(self.write_table, path, *entry) for entry in tables.items()),
        )
        if carried_over:
            self._folder.create(
                f"{name}/{_CARRIED_OVER_MARKER}", json.dumps(carried_over)
            )
        self._folder.create(f"{name}/{_PUBLISHED_MARKER}")
        return Release(self.spark, release_number, path, dict(zip(tables, schemas)))

    def write_table(
        self, release_path: str, table: str, source: DataFrameSource
    ) -> StructType:
        df = source() if callable(source) else source
        df.write.options(**self._options).parquet(f"{release_path}/{table}")
        return df.schema
