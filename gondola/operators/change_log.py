"""Keyed tables backed by an append-only log, so write cost scales with the change rather than the table size.

Readers query a view over ``<table>_log``, which has one partition per delta plus periodic full snapshots. Partitions
older than the latest snapshot are no longer read. Deltas have odd change numbers and snapshots have even ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gondola.sources import tables
from gondola.sources.tables import quoted

_CHANGE_NO_COLUMN = "change_no"


@dataclass(frozen=True)
class ChangeLog:
    """A view named ``table`` with one row per key, backed by an append-only log.

    The latest row for a key wins, except in columns that ``totals`` maps to a SQL aggregate. Rows that fail the SQL
    predicate ``keep_if`` are treated as deleted. The log is compacted into a snapshot after ``compact_after`` changes.
    """

    spark: SparkSession
    table: str
    keys: Sequence[str]
    totals: Mapping[str, str] = field(default_factory=dict)
    keep_if: str = "true"
    compact_after: int = 16

    def create(self, schema: StructType | str) -> None:
        """Create the log and view if missing. An existing table seeds the log and is kept as ``<table>_original``."""
        schema = (
            schema.toNullable().toDDL() if isinstance(schema, StructType) else schema
        )
        table_exists = self.spark.catalog.tableExists(self.table)
        if table_exists and tables.is_view(self.spark, self.table):
            return
        tables.create(
            self.spark,
            self.log,
            f"{schema}, {_CHANGE_NO_COLUMN} bigint",
            partition_by=_CHANGE_NO_COLUMN,
        )
        if table_exists:
            columns = map(quoted, StructType.fromDDL(schema).names)
            tables.add_partition(
                self.read().select(*columns), self.log, _CHANGE_NO_COLUMN, "0"
            )
            tables.rename(
                self.spark,
                self.table,
                tables.sibling_table_name(self.table, "original"),
            )
        tables.define_view(self.spark, self.table, self._query(self.in_use()))

    @property
    def log(self) -> str:
        """The name of the log table backing the view."""
        return tables.sibling_table_name(self.table, "log")

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return tables.read(self.spark, self.table)

    def in_use(self) -> list[int]:
        """Return the change numbers of the active partitions. Older partitions can be dropped."""
        versions = sorted(map(int, tables.partitions(self.spark, self.log)))
        latest_snapshot = max(
            (version for version in versions if version % 2 == 0), default=0
        )
        return [version for version in versions if version >= latest_snapshot]

    def change(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``df``, which must have one row per key, into the table. Idempotent for a given ``batch_id``."""
        self._commit(
            df,
            (
                (max(self.in_use(), default=0) + 1) | 1
                if batch_id is None
                else 2 * batch_id + 1
            ),
        )
        if len(self.in_use()) > self.compact_after:
            self.replace(self.read())

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which must have one row per key."""
        self._commit(df, (max(self.in_use(), default=-1) | 1) + 1)

    def _commit(self, df: DataFrame, version: int) -> None:
        tables.add_partition(df, self.log, _CHANGE_NO_COLUMN, str(version))
        tables.define_view(self.spark, self.table, self._query(self.in_use()))

    def _query(self, versions: Sequence[int]) -> str:
        def merge_expr(name: str) -> str:
            if name in self.keys or len(versions) < 2:
                return quoted(name)
            return self.totals.get(name, f"max_by({quoted(name)}, {_CHANGE_NO_COLUMN})")

        columns = ", ".join(
            f"{merge_expr(name)} AS {quoted(name)}"
            for name in self.spark.table(self.log).columns[:-1]
        )
        is_active = (
            f"{_CHANGE_NO_COLUMN} BETWEEN {versions[0]} AND {versions[-1]}"
            if versions
            else "false"
        )
        group_by = (
            f"GROUP BY {', '.join(map(quoted, self.keys))}" if len(versions) > 1 else ""
        )
        return f"SELECT * FROM (SELECT {columns} FROM {self.log} WHERE {is_active} {group_by}) WHERE {self.keep_if}"
