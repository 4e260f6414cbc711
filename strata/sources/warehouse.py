"""The layered warehouse: one Spark database per layer, Parquet tables inside.

A :class:`Warehouse` names three databases (bronze, silver, gold) whose
storage lives below one root folder, so a whole warehouse can be placed on
shared storage and several warehouses can live side by side.  Loads replace
a table's contents (``full_refresh``); re-running a load therefore adds no
duplicates.  Gold tables are written as tables too, so the dimensions'
surrogate keys are fixed once and every reader sees the same numbering.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_path

LAYERS = ("bronze", "silver", "gold")
# Table property that marks tables whose columns are fixed.
DECLARED = "strata.declared"


class SchemaMismatch(ValueError):
    """A write whose columns differ from the table's declaration."""


class Warehouse:
    """Three layer databases below ``root``.

    ``prefix`` makes the database names unique (``{prefix}bronze`` ...), so
    independent warehouses can share one session.  ``compression`` is the Parquet
    codec of replaced tables and partitions; zstd files are about a quarter smaller than snappy ones.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", compression: str = "zstd"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.compression = compression
        # Folders written by this object: those in use by table, and those replaced since.
        self._current: dict[str, str] = {}
        self._replaced: list[tuple[float, str]] = []

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A fresh warehouse below the session's checkpoint folder (for one run)."""
        tag = uuid.uuid4().hex[:10]
        return cls(spark, scratch_path(spark, f"warehouse-{label}"), prefix=f"{label}_{tag}_")

    def database(self, layer: str) -> str:
        if layer not in LAYERS and layer != "audit":
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}{layer}"

    def location(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def create_layers(self, layers=LAYERS + ("audit",)) -> None:
        for layer in layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                f"LOCATION '{self.location(layer)}'")

    def drop_layers(self) -> None:
        """Drop the layer databases and their tables (the reset of a set-up)."""
        for layer in LAYERS + ("audit",):
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database(layer)}` CASCADE")

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def define_table(self, layer: str, table: str, ddl: str, replace: bool = False) -> None:
        """Declare an empty typed Parquet table (replacing one that exists when asked).

        Later writes must match the declared columns.
        """
        self.create_layers([layer])
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} ({ddl}) USING parquet "
                       f"LOCATION '{self._new_folder(layer, table)}' TBLPROPERTIES ('{DECLARED}' = 'true')")

    def declare_tables(self, layer: str, ddls: dict[str, str]) -> None:
        """Declare the tables that don't exist yet; those that do keep their rows."""
        for table, ddl in ddls.items():
            if not self.exists(layer, table):
                self.define_table(layer, table, ddl)

    def _new_folder(self, layer: str, table: str) -> str:
        return f"{self.location(layer)}/{table}-{uuid.uuid4().hex[:12]}"

    def _check_declaration(self, df: DataFrame, layer: str, table: str) -> None:
        """Raise :class:`SchemaMismatch` if ``df`` differs from the declared columns in name, order or type."""
        name = self.name(layer, table)
        declared = [(f.name, f.dataType.simpleString()) for f in self.spark.table(name).schema.fields]
        given = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        if given != declared and self.spark.sql(f"SHOW TBLPROPERTIES {name}").filter(f"key = '{DECLARED}'").count():
            raise SchemaMismatch(f"{name} is declared as {declared}, the new rows have {given}")

    def define_tables(self, layer: str, ddls: dict[str, str], reset: bool = False) -> None:
        """Create the layer and its empty typed tables, replacing existing ones.

        With ``reset`` the layer database is dropped first, tables and all.
        """
        if reset:
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database(layer)}` CASCADE")
        for table, ddl in ddls.items():
            self.define_table(layer, table, ddl, replace=True)

    def publish_view(self, df: DataFrame, name: str) -> None:
        """Expose ``df`` under ``name`` for SQL users and other queries (session scope)."""
        df.createOrReplaceTempView(name)

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def is_view(self, layer: str, table: str) -> bool:
        return self.spark.catalog.getTable(f"{self.database(layer)}.{table}").tableType == "VIEW"

    def folder(self, layer: str, table: str) -> str:
        """Where the table's files lie."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}")
        return described.filter("col_name = 'Location'").first()["data_type"]

    def has_partition(self, layer: str, table: str, column: str, value: str) -> bool:
        """Whether a table partitioned by the text ``column`` has the partition ``value`` (letters, digits, hyphens)."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name(layer, table)}")
        return partitions.filter(F.col("partition") == f"{column}={value}").count() > 0

    def replace_partition(self, df: DataFrame, layer: str, table: str, column: str, value: str) -> None:
        """Replace exactly one partition of a partitioned table with ``df``, whose columns are matched by name.

        The rows go to a new folder, to which the partition then points, so ``df`` may read the table itself.
        """
        name, path = self.name(layer, table), self._new_folder(layer, table)
        df.select(*[c for c in self.spark.table(name).columns if c != column]).write.parquet(path, compression=self.compression)
        literal = value.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({column} = '{literal}') LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {name} PARTITION ({column} = '{literal}') SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(name)

    def full_refresh(self, df: DataFrame, layer: str, table: str, accept: Callable[[], None] | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the table as stored.

        The rows go to a new folder first, to which the table then points.  A
        write that fails so leaves the old rows in place, and so does one that
        differs from the table's declaration.  ``accept`` is called between the
        two and may raise to keep the old rows, too.  See :meth:`remove_replaced` for
        the folders left behind.
        """
        self.create_layers([layer])
        name, path = self.name(layer, table), self._new_folder(layer, table)
        if self.exists(layer, table) and self.is_view(layer, table):
            self.spark.sql(f"DROP VIEW {name}")
        if self.exists(layer, table):
            self._check_declaration(df, layer, table)
        df.write.parquet(path, compression=self.compression)
        if accept:
            accept()
        columns = self.spark.read.parquet(path).schema
        if self.exists(layer, table) and self.spark.table(name).schema == columns:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(f"{self.database(layer)}.{table}", path=path, source="parquet", schema=columns)
        if name in self._current:
            self._replaced.append((time.monotonic(), self._current[name]))
        self._current[name] = path
        return self.table(layer, table)

    def remove_replaced(self, grace_seconds: float = 3600) -> int:
        """Delete folders that this object wrote and replaced at least ``grace_seconds`` ago; return how many.

        The grace period lets running queries finish.  Folders of other runs stay.
        """
        due = [path for since, path in self._replaced if time.monotonic() - since >= grace_seconds]
        for path in due:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._replaced = [(since, path) for since, path in self._replaced if path not in due]
        return len(due)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        self.create_layers([layer])
        df.write.mode("append").format("parquet").saveAsTable(self.name(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        """Read a whole table by name."""
        return self.spark.table(self.name(layer, table))
