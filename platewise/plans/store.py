"""Warehouse tables on plain Parquet: snapshots, appends and a commit log.

Parquet has no in-place update, so a table that changes as a whole (a dimension after
an upsert) is written as a new snapshot folder and then made current by appending a
record to the commit log; readers only ever follow committed records, so they never
see a half-written snapshot. Fact-like tables grow by appended batches, and each batch
is recorded under an id so a rerun of the same batch is skipped. The catalog tables
(``staging.*``, ``warehouse.*``) are pointed at the current locations after each commit.
Writes assume one writer per warehouse root.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.functions.frames import empty_frame, literal_rows
from platewise.schema import STAGING_TABLES, WAREHOUSE_TABLES
from platewise.session import write_parquet

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("kind", T.StringType()),  # 'snapshot' replaces the table, 'append' adds a batch
        T.StructField("path", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)

# Table property that marks catalog tables as created here, so that only those are replaced.
OWNED = "platewise.warehouse"

NAMESPACES = {"staging": STAGING_TABLES, "warehouse": WAREHOUSE_TABLES}


def namespace_of(table: str) -> str:
    for ns, tables in NAMESPACES.items():
        if table in tables:
            return ns
    return "warehouse"


class TableStore:
    """Tables of one warehouse under ``root``, with their commit log in ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str, register_catalog: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self.register_catalog = register_catalog
        self._log: list | None = None

    # ---- commit log ---------------------------------------------------------------

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return empty_frame(self.spark, COMMIT_SCHEMA)

    def _all_records(self) -> list:
        """The commit log, read once per store object and then kept current by its own commits
        (one writer per warehouse root). A new store object sees other writers' commits."""
        if self._log is None:
            self._log = [r.asDict() for r in self.commits().collect()]
        return self._log

    def _records(self, table: str) -> list:
        """Commit records of one table, oldest first."""
        return sorted((r for r in self._all_records() if r["table_name"] == table), key=lambda r: r["version"])

    def _commit(self, table: str, version: int, kind: str, path: str, batch_id: str | None) -> None:
        row = (table, version, kind, path, batch_id, dt.datetime.now().replace(microsecond=0))
        literal_rows(self.spark, [row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._all_records().append(dict(zip(COMMIT_SCHEMA.fieldNames(), row, strict=True)))

    def latest_note(self, table: str) -> str | None:
        """The note of the table's latest snapshot commit, if any."""
        notes = [r["batch_id"] for r in self._records(table) if r["kind"] == "snapshot"]
        return notes[-1] if notes else None

    def batches(self, table: str) -> list[tuple[int, str, str]]:
        """(version, batch_id, path) of every appended batch, oldest first."""
        return [(r["version"], r["batch_id"], r["path"]) for r in self._records(table) if r["kind"] == "append"]

    def read_paths(self, table: str, paths: list[str], schema: T.StructType | str | None = None) -> DataFrame:
        """Read only some committed batch folders of an appended table.

        A partitioned batch without rows has no file that tells its columns, so they come from ``schema``.
        """
        reader = self.spark.read.option("basePath", self.location(table))
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def committed_batches(self, table: str) -> set[str]:
        return {r["batch_id"] for r in self._records(table) if r["batch_id"] is not None}

    # ---- reads and writes -----------------------------------------------------------

    def location(self, table: str) -> str:
        return f"{self.root}/{namespace_of(table)}/{table}"

    def paths(self, table: str) -> list[str]:
        """Folders that make up the current content: the latest snapshot and later appends."""
        current: list[str] = []
        for r in self._records(table):
            current = [r["path"]] if r["kind"] == "snapshot" else current + [r["path"]]
        return current

    def exists(self, table: str) -> bool:
        return bool(self.paths(table))

    def read(self, table: str, schema: T.StructType | str | None = None) -> DataFrame:
        paths = self.paths(table)
        if not paths:
            if schema is None:
                raise KeyError(f"table {table} has no committed data under {self.root}")
            return empty_frame(self.spark, schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if len(paths) == 1:
            return reader.parquet(paths[0])
        whole = [p for p in paths if "/batch=" not in p.removeprefix(self.location(table))]
        parts = [reader.parquet(*whole)] if whole else []
        # appended batches are folders batch=<id> under the table folder
        reader = reader.option("basePath", self.location(table))
        parts.append(reader.parquet(*[p for p in paths if p not in whole]).drop("batch"))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def write_snapshot(
        self, table: str, df: DataFrame, partition_by: list[str] | None = None, note: str | None = None
    ) -> str:
        """Write ``df`` as a new snapshot folder, then commit it as the table's content.

        ``note`` is kept in the commit record (for example how far the snapshot has
        absorbed another table), so it changes together with the content.
        """
        version = len(self._records(table)) + 1
        path = f"{self.location(table)}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        write_parquet(df, path, partition_by)
        self._commit(table, version, "snapshot", path, note)
        self._point_catalog(table)
        return path

    def append_batch(self, table: str, df: DataFrame, batch_id: str, partition_by: list[str] | None = None) -> bool:
        """Append one batch under its id; a batch id already committed is skipped (returns False)."""
        records = self._records(table)
        if any(r["batch_id"] == batch_id for r in records):
            return False
        version = len(records) + 1
        # a fresh folder per attempt: an attempt that died before its commit is never read or reused
        path = f"{self.location(table)}/batch={version:08d}-{uuid.uuid4().hex[:12]}"
        write_parquet(df, path, partition_by)
        self._commit(table, version, "append", path, batch_id)
        self._point_catalog(table)
        return True

    def append_new(self, table: str, df: DataFrame, keys: list[str] | None = None) -> None:
        """Append the rows that are not stored yet: by ``keys``, or by all columns with repeated rows counted."""
        if self.exists(table):
            stored = self.read(table)
            df = df.join(stored.select(*keys), keys, "left_anti") if keys else df.exceptAll(stored.select(*df.columns))
        self.append_batch(table, df, uuid.uuid4().hex)

    # ---- catalog ----------------------------------------------------------------------

    def _point_catalog(self, table: str) -> None:
        """Point the catalog table ``<namespace>.<table>`` at the table's current content.

        A table of that name that no warehouse of this library created is left as it is.
        """
        if not self.register_catalog:
            return
        paths = self.paths(table)
        ns = namespace_of(table)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
        if self.spark.catalog.tableExists(f"{ns}.{table}"):
            properties = {r["key"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {ns}.{table}").collect()}
            if OWNED not in properties:
                return
            self.spark.sql(f"DROP TABLE {ns}.{table}")
        if len(paths) == 1:
            self.spark.sql(f"CREATE TABLE {ns}.{table} USING parquet LOCATION '{paths[0]}' TBLPROPERTIES ('{OWNED}' = 'true')")
        # a table made of several appended batches is read through ``read`` instead
