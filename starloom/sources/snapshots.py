"""Tables that change together: one marker per load names the folders that make up every table.

A load writes all its rows to new folders first and its marker last.  Readers
follow the latest marker that Spark has marked as finished, so they see
either all changes of a load or none, and a load that stops anywhere leaves
the state before it readable.  Nothing is ever deleted or replaced.

One table may be kept by month: a load then adds to some months, or replaces
them, and leaves the folders of the others alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources.versioned import committed_loads, new_load_id

#: The month of a folder without rows, which only tells the table's columns.
_EMPTY = ""
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
_MARKER = "load string, table_name string, month string, folder string, schema string"


@dataclass(frozen=True)
class Piece:
    """A folder that holds a table, or one of its months."""

    table: str
    month: str | None
    folder: str
    schema: str


@dataclass(frozen=True)
class TableSet:
    """The tables under ``root`` as the latest finished load left them."""

    spark: SparkSession
    root: str
    loads: tuple[str, ...] = ()
    pieces: tuple[Piece, ...] = ()

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> TableSet:
        """The current state of the tables under ``root``; without tables if nothing was loaded yet."""
        finished = committed_loads(spark, f"{root}/_loads")
        if not finished:
            return cls(spark, root)
        rows = spark.read.schema(f"place int, {_MARKER}").parquet(finished[-1]).orderBy("place").collect()
        return cls(spark, root, tuple(r.load for r in rows if r.table_name is None),
                   tuple(Piece(r.table_name, r.month, r.folder, r.schema) for r in rows if r.table_name is not None))

    def tables(self) -> list[str]:
        return list(dict.fromkeys(p.table for p in self.pieces))

    def of(self, table: str) -> list[Piece]:
        return [p for p in self.pieces if p.table == table]

    def write(self, table: str, rows: DataFrame, month: str | None = None) -> list[Piece]:
        """Write ``rows`` to a new folder that no reader sees before :meth:`commit`.

        ``month`` names the column that a table is kept by.  The rebalance
        hint lets adaptive execution split a month that holds most rows.
        """
        folder = f"{self.root}/{table}/load_id={new_load_id()}"
        schema = json.dumps(rows.schema.jsonValue())
        if month is None:
            rows.write.mode("errorifexists").parquet(folder)
            return [Piece(table, None, folder, schema)]
        rows.hint("rebalance", month).write.mode("errorifexists").partitionBy(month).parquet(folder)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(s.getPath().getName() for s in files.listStatus(path) if s.isDirectory())
        found = [n for n in names if n.startswith(f"{month}=")]
        if not found:
            return [Piece(table, _EMPTY, folder, schema)]
        return [Piece(table, n.split("=", 1)[1], f"{folder}/{n}", schema) for n in found]

    def read(self, table: str, months: Iterable[str] | None = None) -> DataFrame:
        """A table, or only its rows of ``months`` (NULL months go by :func:`month_name`)."""
        pieces = self.of(table)
        if not pieces:
            raise KeyError(f"no load has written {table}")
        schema = StructType.fromJson(json.loads(pieces[-1].schema))
        names = None if months is None else set(months)
        wanted = [p for p in pieces if p.month != _EMPTY and (names is None or p.month in names)]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if wanted[0].month is not None:
            reader = reader.option("basePath", f"{self.root}/{table}")
        return reader.parquet(*[p.folder for p in wanted]).select(*schema.names)

    def draft(self, changes: dict[str, list[Piece]]) -> TableSet:
        """The tables as they would be with the pieces of ``changes``; only the caller sees them."""
        kept = [p for p in self.pieces if p.table not in changes]
        return replace(self, pieces=(*kept, *(p for ps in changes.values() for p in ps)))

    def commit(self, changes: dict[str, list[Piece]], load: str | None = None) -> TableSet:
        """Make the pieces of ``changes`` the tables' new contents, all at once.

        ``load`` is logged as done, so that a restarted job can tell.
        """
        after = replace(self.draft(changes), loads=self.loads if load is None else (*self.loads, load))
        rows = [*((name, None, None, None, None) for name in after.loads),
                *((None, p.table, p.month, p.folder, p.schema) for p in after.pieces)]
        marker = self.spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"place int, {_MARKER}")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_loads/{new_load_id()}")
        return after


def month_name(month: str | None) -> str:
    """How :class:`Piece` names a month; rows without one are kept together."""
    return _NO_MONTH if month is None else month
