"""Warehouse storage: layered tables in the session catalog, replaced in one step.

Each layer (``bronze``, ``silver``, ``gold``, ``report``, plus ``audit`` and ``quarantine``) is
a catalog database. Rows live in Parquet folders under the warehouse root and every table is a
view over its current folder, so a single ``CREATE OR REPLACE VIEW`` moves it, whatever its
columns. There are three ways to write:

- ``replace`` writes a new version of one table completely before its view moves to it. A
  version that is already complete is not written again, so a rerun resumes where it stopped.
- ``append`` adds a batch to the current version. A batch becomes visible in one rename and is
  added once, however often it is retried.
- ``write_build`` and ``publish`` replace several tables together. Their views read the build
  that one further view, ``current_build``, names; replacing that view switches them all at once.

The root is a folder under ``spark.sql.warehouse.dir``, which on a cluster is shared storage; if it
is not set there, under ``spark.checkpoint.dir``.
Superseded versions stay until an operator's retention job removes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import warehouse_dir

LAYERS = ("bronze", "silver", "gold", "report", "audit", "quarantine")
FIRST_BATCH = "0"
PATH = "strata.path"  # view property that names the folder of a replaced table

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)


def new_version() -> str:
    """A version id that sorts by creation time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass
class TableVersion:
    layer: str
    name: str
    version: str
    path: str
    rows: int | None = None  # counted while writing; None when the version already existed


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = root or warehouse_dir(spark) + "/strata"
        self.prefix = prefix
        self._ready: set[str] = set()

    @staticmethod
    def of_folder(spark: SparkSession, source_dir: str) -> Warehouse:
        """A warehouse of its own for one source folder, for jobs that add to what is already stored."""
        tag = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
        return Warehouse(spark, f"{warehouse_dir(spark)}/strata-{tag}", f"from_{tag}_")

    # Catalog names
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def create_layers(self, reset: bool = False) -> None:
        """Creates the layer databases; with ``reset`` drops them (and their views) first."""
        for layer in LAYERS:
            if reset:
                self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database(layer)}` CASCADE")
                self._ready.discard(layer)
            self._ensure(layer)

    def _ensure(self, layer: str) -> None:
        if layer not in self._ready:
            # The databases hold only views; their folders stay with the tables, on storage that is writable.
            folder = f"{self.root}/databases/{self.database(layer)}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{folder}'")
            self._ready.add(layer)

    # Files
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        """The file system and path object of ``path``."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def is_complete(self, path: str) -> bool:
        """Whether Spark finished writing the folder."""
        fs, p = self._fs(path + "/_SUCCESS")
        return bool(fs.exists(p))

    def _write(self, df: DataFrame, path: str) -> int | None:
        """Writes ``df`` and returns its row count; None if the folder is already complete."""
        if self.is_complete(path):
            return None
        # Count the rows as they are written, without a second pass.
        observation = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return int(observation.get["rows"])

    def _view(self, layer: str, name: str, select: str, path: str = "") -> None:
        self._ensure(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} TBLPROPERTIES ('{PATH}' = '{path}') AS {select}")

    def _property(self, layer: str, name: str) -> str:
        """Folder of the current version of a table, or "" without one."""
        if not self.exists(layer, name):
            return ""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, name)}").where(F.col("key") == PATH).first()
        return found["value"] if found else ""

    # One table
    def replace(self, df: DataFrame, layer: str, name: str, version: str | None = None) -> TableVersion:
        """Writes ``df`` as a new version of ``layer.name`` and moves the table to it.

        With a ``version`` that is already complete, nothing is written and the table moves to
        that version (resume after a stop).
        """
        version = version or new_version()
        folder = f"{self.table_dir(layer, name)}/v={version}"
        path = f"{folder}/batch={FIRST_BATCH}"
        rows = self._write(df, path)
        columns = ", ".join(f"`{c}`" for c in df.columns)
        self._view(layer, name, f"SELECT {columns} FROM parquet.`{folder}`", folder)
        return TableVersion(layer, name, version, path, rows)

    def open_table(self, schema: T.StructType | str, layer: str, name: str) -> None:
        """Makes sure that there is a table to append to.

        If the catalog has no such table, the one that an earlier session opened here is found
        again with its rows; otherwise it starts empty.
        """
        if not self.exists(layer, name):
            self.replace(self.spark.createDataFrame([], schema), layer, name, version="opened")

    def append(self, df: DataFrame, layer: str, name: str, batch: str) -> TableVersion:
        """Adds ``df`` as ``batch`` to the current version of ``layer.name``, or starts the table with it.

        A batch that is already there is left as it is. Readers see all of a batch or nothing.
        """
        if not self.exists(layer, name):
            self.replace(df.limit(0), layer, name)
        folder = self._property(layer, name)
        path = f"{folder}/batch={batch}"
        fs, target = self._fs(path)
        rows = None
        if not fs.exists(target):
            hidden = f"{folder}/.{uuid.uuid4().hex}"
            rows = self._write(df, hidden)
            fs.rename(self._fs(hidden)[1], target)
        return TableVersion(layer, name, batch, path, rows)

    def append_new(self, df: DataFrame, layer: str, name: str, keys: tuple[str, ...], batch: str) -> TableVersion | None:
        """Adds the rows of ``df`` whose ``keys`` the table does not hold yet; None if there are none."""
        if self.exists(layer, name):
            df = df.join(self.table(layer, name).select(*keys), list(keys), "left_anti").select(*df.columns)
            if df.isEmpty():
                return None
        return self.append(df, layer, name, batch)

    def current_version(self, layer: str, name: str) -> str:
        """Id of the current version of a replaced table, or "" without one."""
        return self._property(layer, name).rpartition("/v=")[2]

    def batches(self, layer: str, name: str) -> dict[str, str]:
        """Folders of the batches in the current version of a table, by id; the first is ``FIRST_BATCH``."""
        folder = self._property(layer, name)
        if not folder:
            return {}
        fs, p = self._fs(folder)
        found = sorted(s.getPath().getName() for s in fs.listStatus(p))
        return {name.partition("=")[2]: f"{folder}/{name}" for name in found if name.startswith("batch=")}

    # Several tables together
    def write_build(self, df: DataFrame, layer: str, name: str, build: str) -> TableVersion:
        """Writes ``df`` as part of a build; readers see it once ``publish`` switches to the build."""
        # Builds with the same columns share a folder, so that one view can read any of them.
        layout = hashlib.sha1(repr([(f.name, f.dataType.simpleString()) for f in df.schema]).encode()).hexdigest()[:8]
        path = f"{self.table_dir(layer, name)}/layout-{layout}/build=b{build}"
        return TableVersion(layer, name, build, path, self._write(df, path))

    def read_build(self, version: TableVersion) -> DataFrame:
        return self.spark.read.parquet(version.path)

    def publish(self, layer: str, versions: list[TableVersion]) -> None:
        """Switches the tables of one build to it, all in one statement.

        A table that is new, or whose columns changed, first gets a view that reads the published
        build as before and the new one after the switch; columns that the old build lacks are NULL.
        """
        pointer = self.qualified(layer, "current_build")
        if not self.exists(layer, "current_build"):
            self._view(layer, "current_build", "SELECT '' AS build")
        for v in versions:
            folder = v.path.rpartition("/")[0]
            before = self._property(layer, v.name)
            if before == folder:
                continue
            columns = self.spark.read.parquet(v.path).schema
            select = f"SELECT {', '.join(f'`{f.name}`' for f in columns)} FROM parquet.`{folder}` WHERE build = (SELECT build FROM {pointer})"
            if before:
                old = set(self.spark.read.parquet(before).columns)
                same = ", ".join(f"CAST({f'`{f.name}`' if f.name in old else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in columns)
                select += f" UNION ALL SELECT {same} FROM parquet.`{before}` WHERE build = (SELECT build FROM {pointer})"
            self._view(layer, v.name, select, folder)
        self._view(layer, "current_build", f"SELECT 'b{versions[0].version}' AS build")

    def published(self, layer: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
        """Several tables as the build that is published now holds them, whatever is published later."""
        build = self.table(layer, "current_build").first()["build"]
        return {name: self.spark.read.parquet(f"{self._property(layer, name)}/build={build}") for name in names}

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.spark.catalog.tableExists(f"{self.database(layer)}.{name}"))

    def row_count(self, version: TableVersion) -> int:
        """Rows of a written version: counted during the write, else read from the files."""
        if version.rows is not None:
            return version.rows
        return self.spark.read.parquet(version.path).count()

    # Audit
    def record(self, run_id: str, rows: list[tuple]) -> None:
        """Appends audit rows (layer, table_name, rows, rejected, seconds, status, error)."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        data = [(run_id, *r, now) for r in rows]
        df = self.spark.createDataFrame(data, AUDIT_SCHEMA)
        self.append(df.coalesce(1), "audit", "load_audit", f"{run_id}-{new_version()}")

    def audit(self, run_id: str | None = None) -> DataFrame:
        df = self.table("audit", "load_audit")
        return df if run_id is None else df.where(df.run_id == run_id)
