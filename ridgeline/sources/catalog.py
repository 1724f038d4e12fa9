"""Warehouse storage: layer namespaces, stored tables, staged refreshes and
the load audit table.

Every table is an external Parquet table at ``<root>/<layer>/<table>``,
registered in the session catalog under ``<name>_<layer>.<table>``, so a
new session re-registers existing data instead of colliding with it. The
root should be shared storage on a cluster (the warehouse folder).

A full refresh writes a new version of the table once, to a folder of its
own, and then switches the table to it. A load that fails at any point leaves
the table with its previous rows. A version counts once Spark has marked it
complete, so a new session finds the newest one. Partitions are replaced in the
same way, each on its own. No file of an earlier run is ever changed or deleted:
old versions stay in storage until whoever runs the warehouse deletes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The layers that hold data. "meta" holds the audit, rejected lines and lists.
DATA_LAYERS = ("bronze", "silver", "gold")
LAYERS = (*DATA_LAYERS, "meta")

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("seconds", T.LongType()),
        T.StructField("error_class", T.StringType()),
        T.StructField("error_state", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)


# Version folders are named by when they were begun.
_STAMP = "%Y%m%dT%H%M%S%f"


def _partition(folder: str) -> str:
    """The SQL partition clause for a partition folder such as ``a=1/b=x``."""
    pairs = (part.split("=", 1) for part in folder.split("/"))
    values = ((column, unquote(value).replace("\\", "\\\\").replace("'", "\\'")) for column, value in pairs)
    return "PARTITION (" + ", ".join(f"`{column}` = '{value}'" for column, value in values) + ")"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def utc_now() -> dt.datetime:
    """The current time, timezone-aware in UTC (stored as an instant)."""
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class AuditEntry:
    """One step of a load, as recorded in the audit table."""

    layer: str
    table_name: str | None
    step: int | None
    status: str
    row_count: int | None = None
    started_at: dt.datetime | None = None
    ended_at: dt.datetime | None = None
    error_class: str | None = None
    error_state: str | None = None
    error_message: str | None = None

    @property
    def seconds(self) -> int | None:
        if self.started_at is None or self.ended_at is None:
            return None
        return int((self.ended_at - self.started_at).total_seconds())


@dataclass
class Warehouse:
    """Layered storage under ``root`` with namespaces prefixed by ``name``."""

    spark: SparkSession
    root: str
    name: str = "ridgeline"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def location(self, layer: str, table: str) -> str:
        """Where a table starts out: a new folder after each reset of the data layers."""
        since = self._last_reset() if layer in DATA_LAYERS else ""
        return "/".join(filter(None, [self.root.rstrip("/"), layer, since, table]))

    def staging(self, *parts: str) -> str:
        """A staging folder private to this run."""
        return "/".join([self.root.rstrip("/"), "_staging", self.run_id, *parts])

    def create_layers(self) -> None:
        """Create the layer namespaces if missing."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)} "
                f"LOCATION '{self.root.rstrip('/')}/{layer}'"
            )

    def reset(self) -> None:
        """Drop every table and view in the bronze, silver and gold layers, whoever
        made it. Other namespaces and the audit stay.

        Stored files stay where they are, but are not taken up again.
        """
        self.create_layers()
        files, folder = self._folder(f"{self.root.rstrip('/')}/_resets/{utc_now():{_STAMP}}")
        files.mkdirs(folder)
        for layer in DATA_LAYERS:
            for entry in self.spark.catalog.listTables(self.namespace(layer)):
                if not entry.isTemporary:
                    self._unregister(self.table(layer, f"`{entry.name}`"), entry.tableType)

    def _unregister(self, name: str, kind: str) -> None:
        """Drop a table or view, but none of its files."""
        if kind == "VIEW":
            self.spark.sql(f"DROP VIEW {name}")
            return
        if kind == "MANAGED":
            # Dropping a managed table deletes its folders, so it gets an empty one first.
            empty = self.staging("dropped", uuid.uuid4().hex)
            if self.spark.sql(f"DESCRIBE TABLE {name}").where("col_name = '# Partition Information'").count():
                for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect():
                    self.spark.sql(f"ALTER TABLE {name} {_partition(row.partition)} SET LOCATION '{empty}'")
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{empty}'")
        self.spark.sql(f"DROP TABLE {name}")

    def objects(self) -> DataFrame:
        """The tables and views in the three data layers, with their row counts."""
        found = []
        for layer in DATA_LAYERS:
            for entry in self.spark.catalog.listTables(self.namespace(layer)):
                if entry.isTemporary:
                    continue
                kind = "view" if entry.tableType == "VIEW" else "table"
                found.append((layer, entry.name, kind, self.read(layer, entry.name).count()))
        return self.spark.createDataFrame(found, "layer string, object_name string, kind string, row_count bigint")

    def ensure_table(
        self, layer: str, table: str, schema: T.StructType, partitioned_by: tuple[str, ...] = ()
    ) -> str:
        """Register the stored table (creating it empty if new)."""
        name = self.table(layer, table)
        if not self.exists(layer, table):
            newest = None if partitioned_by else self._newest_version(layer, table)
            self._register(layer, table, schema, newest or self.location(layer, table), partitioned_by)
        return name

    def _register(self, layer: str, table: str, schema: T.StructType, path: str, partitioned_by: tuple[str, ...] = ()) -> None:
        name = self.table(layer, table)
        partition = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{partition} LOCATION '{path}'")
        files, folder = self._folder(path)
        if partitioned_by and files.exists(folder):
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        if partitioned_by:
            self._use_partitions(name, self._complete_versions(layer, table))

    def _folder(self, path: str):
        """The file system of a path, and the path on it."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def _versions(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/_versions/{layer}/{table}"

    def _new_version(self, layer: str, table: str) -> str:
        return f"{self._versions(layer, table)}/{utc_now():{_STAMP}}-{self.run_id}"

    def _complete_versions(self, layer: str, table: str, since_reset: bool = True) -> list[str]:
        """The complete versions of a table, oldest first."""
        files, folder = self._folder(self._versions(layer, table))
        if not files.exists(folder):
            return []
        done = files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(folder, "*/_SUCCESS"))
        since = self._last_reset() if since_reset and layer in DATA_LAYERS else ""
        versions = [str(f.getPath().getParent().toString()) for f in done]
        return sorted(v for v in versions if v.rsplit("/", 1)[1] > since)

    def _newest_version(self, layer: str, table: str) -> str | None:
        """The newest complete version of a table, if it has any."""
        return max(self._complete_versions(layer, table), default=None)

    def _use_partitions(self, name: str, versions: list[str]) -> None:
        """Point each partition of a table to the last of the versions that has it."""
        newest = {}
        for version in versions:
            files, folder = self._folder(version)
            found = (f.getPath() for f in files.listStatus(folder) if f.isDirectory())
            newest |= {p.getName(): p.toString() for p in found if "=" in p.getName()}
        for partition, path in newest.items():
            clause, place = _partition(partition), path.replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clause} LOCATION '{place}'")
            self.spark.sql(f"ALTER TABLE {name} {clause} SET LOCATION '{place}'")

    def _last_reset(self) -> str:
        """When the data layers were last reset; empty if never."""
        files, folder = self._folder(f"{self.root.rstrip('/')}/_resets")
        return max((f.getPath().getName() for f in files.listStatus(folder)), default="") if files.exists(folder) else ""

    def find(self, layer: str, table: str, schema: T.StructType) -> bool:
        """Whether a table is stored; registers it if another session stored it."""
        if not self.exists(layer, table):
            path = self._newest_version(layer, table)
            if path is None:
                return False
            self._register(layer, table, schema, path)
        return True

    def drop_old_versions(self, layer: str, table: str) -> list[str]:
        """Delete the versions that this run wrote before the table's newest one,
        which must hold all of the table's partitions.

        Returns the remaining old versions, which earlier runs wrote.
        """
        left = []
        for path in self._complete_versions(layer, table, since_reset=False)[:-1]:
            if path.endswith(f"-{self.run_id}"):
                self._remove(path)
            else:
                left.append(path)
        return left

    def overwrite_partitions(self, layer: str, table: str, rows: DataFrame, schema: T.StructType) -> int:
        """Replace the partitions of a stored table that ``rows`` has; returns rows written.

        The table is partitioned by the last column of ``schema``.
        """
        name, path = self.table(layer, table), self._new_version(layer, table)
        self._write(rows, schema, path, schema.names[-1])
        self._use_partitions(name, [path])
        self.spark.catalog.refreshTable(name)
        return self.spark.read.schema(schema).parquet(path).count()

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table(layer, table))

    def _remove(self, path: str) -> None:
        """Delete a folder that this run made."""
        files, folder = self._folder(path)
        files.delete(folder, True)

    def stage(self, df: DataFrame, schema: T.StructType, *parts: str) -> tuple[DataFrame, int]:
        """Write ``df`` (columns by name, cast to ``schema``) to a staging
        folder of this run; return the staged rows and their count."""
        path = self.staging(*parts)
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(path)
        staged = self.spark.read.schema(schema).parquet(path)
        return staged, staged.count()

    def _write(self, df: DataFrame, schema: T.StructType, path: str, *partitioned_by: str) -> None:
        """Write ``df`` to a new folder, or leave nothing there."""
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        try:
            typed.write.partitionBy(*partitioned_by).parquet(path)
        except Exception:
            self._remove(path)
            raise

    def full_refresh(self, layer: str, table: str, df: DataFrame, schema: T.StructType) -> int:
        """Replace all rows of a stored table with ``df``; returns rows written.

        The table takes on ``schema``, also if it had another one. If the
        write fails the table keeps its previous rows. Rerunning with the same
        input gives the same table.
        """
        path = self._new_version(layer, table)
        self._write(df, schema, path)
        name = self.table(layer, table)
        if self.exists(layer, table) and _ddl(self.spark.table(name).schema) == _ddl(schema):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        else:
            if self.exists(layer, table):
                self._unregister(name, self.spark.catalog.getTable(name).tableType)
            self._register(layer, table, schema, path)
        self.spark.catalog.refreshTable(name)
        # The file footers hold the row counts.
        return self.spark.read.schema(schema).parquet(path).count()

    def append(self, layer: str, table: str, rows: DataFrame) -> None:
        """Add rows to a stored table, which they may have been computed from."""
        name, parts = self.table(layer, table), (layer, f"{table}_rows")
        staged, _ = self.stage(rows, self.spark.table(name).schema, *parts)
        try:
            staged.write.insertInto(name)
        finally:
            self._remove(self.staging(*parts))
        self.spark.catalog.refreshTable(name)

    def publish_view(self, layer: str, view: str, sql: str) -> str:
        """Create or replace a named view over stored tables."""
        name = self.table(layer, view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
        return name

    # Load audit.

    def audit_table(self) -> str:
        return self.ensure_table("meta", "load_audit", AUDIT_SCHEMA, ("run_id",))

    def append_audit(self, entries: list[AuditEntry]) -> None:
        """Append audit rows for this run (a handful of rows per load).

        Each run writes to its own partition folder, so loads that overlap
        never touch each other's files.
        """
        name = self.audit_table()
        rows = [
            (
                self.run_id,
                e.layer,
                e.table_name,
                e.step,
                e.status,
                e.row_count,
                e.started_at,
                e.ended_at,
                e.seconds,
                e.error_class,
                e.error_state,
                e.error_message,
            )
            for e in entries
        ]
        df = self.spark.createDataFrame(rows, AUDIT_SCHEMA)
        df.drop("run_id").coalesce(1).write.mode("append").parquet(
            f"{self.location('meta', 'load_audit')}/run_id={self.run_id}"
        )
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (run_id = '{self.run_id}')")
        self.spark.catalog.refreshTable(name)

    def audit_rows(self, run_id: str | None = None) -> DataFrame:
        """Audit rows of one run (default: this one)."""
        return self.spark.table(self.audit_table()).where(F.col("run_id") == F.lit(run_id or self.run_id))
