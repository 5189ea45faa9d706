"""Merge-on-read keyed tables whose upsert cost scales with batch size rather than table size.

Each batch is committed as one release containing the new version of every changed row, and reads return the latest
version of each key. Rows are sorted by a hash of their lookup columns, so Parquet's page index lets a small batch
skip the pages it does not need. To limit read amplification, every 8th release compacts the previous 7, every 64th
the previous 63, and so on. A row is therefore rewritten once each time the history grows eightfold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators.frames import extend, union_by_name, create_summary_df
from seatwright.operators.joins import lookup
from seatwright.session import get_shuffle_partitions
from seatwright.sources.releases import ReleaseStore

TOMBSTONE_COLUMN = "_removed"
"""Delete marker. Upserting a row with this column set to true deletes its key from the table."""

_ROWS_PER_PAGE = 1000
# Above this many lookup values, a full scan is cheaper than checking every page against each value.
_MAX_PROBES = 256


@dataclass(frozen=True)
class KeyedTable:
    """A table's schema and primary key. ``found_by`` lists optional lookup columns, which must never change for a key."""

    columns: str
    key: Sequence[str]
    found_by: Sequence[str] = ()

    @property
    def hash(self) -> str:
        return f"hash({', '.join(self.found_by) or 0})"


@dataclass(frozen=True)
class _CommitState:
    """The last committed batch number and each table's data directories, keyed by release number."""

    number: int
    parts: Mapping[str, Mapping[int, str]]


class ChangeLog:
    """A set of keyed tables at one location that are updated atomically. Supports only a single writer."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Mapping[str, KeyedTable],
        compact_after: int = 8,
    ):
        self._spark = spark
        self._store = ReleaseStore(
            spark, location, {"parquet.page.row.count.limit": _ROWS_PER_PAGE}
        )
        self._tables = tables
        self._compact_after = compact_after
        self._written_up_to: _CommitState | None = None

    def has_applied(self, batch_number: int) -> bool:
        return self._position().number >= batch_number

    def upsert(self, batch_number: int, changes: Mapping[str, DataFrame]) -> None:
        """Upsert a batch with at most one row per key in each table. Batches that were already applied are skipped."""
        state = self._position()
        if state.number >= batch_number:
            return
        output_dfs, retained_parts = {}, {}
        for table, df in changes.items():
            df = extend(
                df,
                **{
                    TOMBSTONE_COLUMN: (
                        TOMBSTONE_COLUMN if TOMBSTONE_COLUMN in df.columns else "false"
                    )
                },
                _version=f"{batch_number}L",
            )
            retained_parts[table] = {
                n: path
                for n, path in state.parts[table].items()
                if n <= self._last_before(batch_number)
            }
            paths_to_compact = [
                path
                for n, path in state.parts[table].items()
                if n not in retained_parts[table]
            ]
            if paths_to_compact:
                df = self._latest(
                    table, union_by_name(self._scan(table, paths_to_compact), df)
                )
            output_dfs[table] = self._sorted(
                table,
                df if retained_parts[table] else df.filter(f"NOT {TOMBSTONE_COLUMN}"),
            )

        self.refresh()
        path = self._store.append(output_dfs, batch_number).path
        updated_parts = {
            table: {**retained_parts[table], batch_number: f"{path}/{table}"}
            for table in changes
        }
        self._written_up_to = _CommitState(
            batch_number, {**state.parts, **updated_parts}
        )

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, optionally filtered to the lookup keys in ``matching``, which must be distinct."""
        table_spec = self._tables[table]
        paths = list(self._position().parts[table].values())
        if not paths:
            return create_summary_df(self._spark, [], table_spec.columns)
        df = self._scan(table, paths)
        if matching is not None:
            hashes = [
                key_hash
                for (key_hash,) in matching.selectExpr(table_spec.hash).take(
                    _MAX_PROBES + 1
                )
            ]
            if len(hashes) <= _MAX_PROBES:
                df = df.filter(_build_hash_predicate(hashes))
            # Wrap the join key in a struct for null-safe equality.
            join_key_expr = f"struct({', '.join(table_spec.found_by)}) AS _match"
            distribute_by = ", ".join(table_spec.key)
            df = lookup(
                df.selectExpr("*", join_key_expr),
                matching.selectExpr(join_key_expr),
                ["_match"],
                "inner",
                distribute_by,
            )
        df = self._latest(table, df) if len(paths) > 1 else df
        return df.filter(f"NOT {TOMBSTONE_COLUMN}").drop(
            TOMBSTONE_COLUMN, "_version", "_hash", "_match"
        )

    def refresh(self) -> None:
        """Invalidate the commit state, which the writer caches to avoid listing the storage location."""
        self._written_up_to = None

    def _last_before(self, release_number: int) -> int:
        """Return the number of the last batch that is not compacted into the given release."""
        span = 1
        while release_number and release_number % (span * self._compact_after) == 0:
            span *= self._compact_after
        return release_number - span

    def _position(self) -> _CommitState:
        return self._written_up_to or self._stored_position()

    def _stored_position(self) -> _CommitState:
        latest_number = -1
        parts = {table: {} for table in self._tables}
        last_uncovered_batch = {}
        for release in self._store.history():
            latest_number = max(latest_number, release.number)
            for table in release.tables():
                if release.number <= last_uncovered_batch.get(table, latest_number):
                    parts[table][release.number] = f"{release.path}/{table}"
                    last_uncovered_batch[table] = self._last_before(release.number)
        return _CommitState(latest_number, parts)

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        schema_ddl = f"{self._tables[table].columns}, {TOMBSTONE_COLUMN} BOOLEAN, _version BIGINT, _hash INT"
        return self._spark.read.load(paths, "parquet", schema_ddl)

    def _latest(self, table: str, versions_df: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self._tables[table].key)} ORDER BY _version DESC)"
        return extend(versions_df, _age=row_number_expr).filter("_age = 1").drop("_age")

    def _sorted(self, table: str, df: DataFrame) -> DataFrame:
        """Cluster rows so that each file holds a few sorted hash ranges. Spark splits skewed ranges when rebalancing."""
        df = extend(df, _hash=self._tables[table].hash)
        if not self._tables[table].found_by:
            return df
        with_range_df = extend(
            df,
            _range=f"shiftright(_hash, {30 - get_shuffle_partitions(self._spark).bit_length()})",
        )
        return (
            with_range_df.hint("rebalance", "_range")
            .drop("_range")
            .sortWithinPartitions("_hash")
        )


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    """Build a balanced OR tree of equality predicates. With ``IN``, the page index would use only the min and max."""
    if len(hashes) < 2:
        return f"_hash = {hashes[0]}" if hashes else "false"
    return f"({_build_hash_predicate(hashes[::2])} OR {_build_hash_predicate(hashes[1::2])})"
