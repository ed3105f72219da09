"""Stored tables and lasting views by name in the session's catalog.

A named table points at the Parquet folder of the version in force. Replacing the
table writes a new folder and then moves the name, so queries by name and the views
over it follow at once, and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.store import LedgerStore

REGISTER_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class NamedTables:
    """Tables and views of one database, by default the session's current one."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark, self.database = spark, database or spark.catalog.currentDatabase()
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def full(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.full(name))

    @contextmanager
    def _partitions_from_folders(self) -> Iterator[None]:
        """Tables created meanwhile find their partitions in their folder, so moving the name moves them all."""
        before = self.spark.conf.get(REGISTER_PARTITIONS)
        self.spark.conf.set(REGISTER_PARTITIONS, "false")
        try:
            yield
        finally:
            self.spark.conf.set(REGISTER_PARTITIONS, before)

    def point(self, name: str, path: str) -> None:
        """Let ``name`` read the Parquet files in ``path``; a table of other columns is defined anew."""
        full = self.full(name)
        if self.spark.catalog.tableExists(full):
            if self.read(name).schema == self.spark.read.parquet(path).schema:
                self.spark.sql(f"ALTER TABLE {full} SET LOCATION {quoted(path)}")
                return
            self.spark.sql(f"DROP TABLE {full}")  # the table is external, so its files stay
        with self._partitions_from_folders():
            self.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION {quoted(path)}")

    def point_at_loads(self, name: str, store: LedgerStore, table: str, columns: DataFrame) -> None:
        """Let ``name`` read the rows in force of an append-only table, one partition (``load``) for each load.

        Only the rows still in force of loads that were superseded in part are written
        again. ``columns`` gives the columns of a table without loads.
        """
        rows = store.read(table)
        parts = {f"load={load}": path or (lambda load=load: self._rest(store, table, load)) for load, path in self._loads(store, table).items()}
        self.point_at_parts(name, (columns if rows is None else rows).withColumn("load", F.lit("")), ["load"], parts, f"{store.root}/{table}")

    def point_at_parts(self, name: str, columns: DataFrame, by: Sequence[str], parts: Mapping[str, str | Callable[[], str]], root: str) -> None:
        """Let ``name`` read each partition (``column=value/...``) in its own folder.

        Only partitions whose folder changed are moved; the table keeps the folders in
        its properties. A folder given as a function is written when it is needed.
        """
        full, marks = self.full(name), {}
        fields = {field.name: field.dataType for field in columns.schema if field.name not in by}
        if self.spark.catalog.tableExists(full):
            marks = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
            if {f.name: f.dataType for f in self.read(name).schema if f.name not in by} != fields:
                self.spark.sql(f"DROP TABLE {full}")
                marks = {}
        if not self.spark.catalog.tableExists(full):
            listed = ", ".join([*[f"`{c}` {kind.simpleString()}" for c, kind in fields.items()], *[f"`{c}` STRING" for c in by]])
            self.spark.sql(f"CREATE TABLE {full} ({listed}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION {quoted(root)}")
        held = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {full}").collect()}
        spec = lambda part: "PARTITION (" + ", ".join(f"`{c}` = {quoted(v)}" for c, v in (step.split("=", 1) for step in part.split("/"))) + ")"
        new, moved = [], {}
        for part, path in parts.items():
            if callable(path):
                if part in held:
                    continue
                path = path()
            if part not in held:
                new.append(f"{spec(part)} LOCATION {quoted(path)}")
            elif marks.get(f"folder.{part}") != path:
                self.spark.sql(f"ALTER TABLE {full} {spec(part)} SET LOCATION {quoted(path)}")
            else:
                continue
            moved[f"folder.{part}"] = path
        if new:
            self.spark.sql(f"ALTER TABLE {full} ADD {' '.join(new)}")
        if moved:
            listed = ", ".join(f"{quoted(key)} = {quoted(path)}" for key, path in moved.items())
            self.spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ({listed})")
        gone = held - parts.keys()
        if gone:
            self.spark.sql(f"ALTER TABLE {full} DROP {', '.join(map(spec, sorted(gone)))}")

    @staticmethod
    def _loads(store: LedgerStore, table: str) -> dict[str, str | None]:
        """Folder of each load with rows in force; None, under a name with its number of units, if not all are."""
        def units(entries: DataFrame) -> dict:
            of_table = entries.where((F.col("table") == table) & F.col("run_path").isNotNull())
            return {(r["run_id"], r["run_path"]): r["n"] for r in of_table.groupBy("run_id", "run_path").agg(F.count("*").alias("n")).collect()}

        every = units(store.ledger())
        return {run if n == every[run, path] else f"{run}-{n}": path if n == every[run, path] else None
                for (run, path), n in units(store.current()).items()}

    @staticmethod
    def _rest(store: LedgerStore, table: str, load: str) -> str:
        """Write the rows in force of a load that was superseded in part."""
        run = load.split("-")[0]
        units = store.current().where((F.col("table") == table) & (F.col("run_id") == run)).select(F.col("unit").alias("_unit"))
        rows = store.spark.read.parquet(store.run_path(table, run))
        path = f"{store.root}/_named/{table}/{store.new_run_id()}"
        rows.join(units, F.col(store.unit_column).cast("string") == F.col("_unit"), "left_semi").write.parquet(path)
        return path

    def define_view(self, name: str, query: str) -> None:
        """A lasting view, evaluated on read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full(name)} AS {query}")
