"""Layer tables stored as Parquet folders under one lakehouse root.

``<root>/<layer>/<table>`` holds each table named in :data:`civiclake.schemas.LAYER_TABLES`.
Writers check the declared schema first, never overwrite a table that the
DataFrame being written reads from (a Parquet overwrite of its own input
deletes the input), and report written row counts through an
:class:`~pyspark.sql.Observation` instead of re-scanning the output.

A store that registers its tables writes every overwrite to a new folder below
the table's own and then points the name at it, so a query by name sees the old
table or the new one, never half of either.  Earlier versions stay until their
owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civiclake import schemas
from civiclake.sources.workspace import new_run_folder, path_exists

CURSOR_TABLE = "state.extraction_cursor"
#: Whether Spark's catalog keeps a list of a table's partitions; without one, they are found in its folder.
LIST_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def _plain(path: str) -> str:
    """A path without a ``file:`` scheme or a trailing slash."""
    return path.replace("file://", "").replace("file:", "").rstrip("/")


class LayerStore:
    """Read and write the lakehouse's tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet", register: bool = False):
        """``register``: also register every written table in the session catalog under its
        layer name, refusing a name that is already registered at another path."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = file_format
        self.register = register

    def base(self, table: str) -> str:
        """The table's own folder."""
        layer, name = table.split(".", 1)
        return f"{self.root}/{layer}/{name}"

    def path(self, table: str) -> str:
        """The folder that holds the table's rows now."""
        return self._own_location(table) or self.base(table)

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Scan a stored table; a table that was never written is a clear error."""
        if not self.exists(table):
            raise FileNotFoundError(f"table {table} has not been written under {self.root}")
        schema, _ = self._declared(table)
        return self.spark.read.schema(schema).format(self.format).load(self.path(table))

    def _declared(self, table: str):
        if table == CURSOR_TABLE:
            return schemas.CURSOR_STATE, ()
        if table not in schemas.LAYER_TABLES:
            raise KeyError(f"unknown table {table}")
        return schemas.LAYER_TABLES[table]

    def _refuse_self_overwrite(self, df: DataFrame, table: str) -> None:
        target = _plain(self.base(table)) + "/"
        if any(_plain(f).startswith(target) for f in df.inputFiles()):
            raise ValueError(f"refusing to overwrite {table}: the DataFrame reads from it")

    def write(self, df: DataFrame, table: str, mode: str) -> int:
        """Write ``df`` in ``mode`` ('append' or 'overwrite') after checking its schema; return rows written."""
        schema, partition_by = self._declared(table)
        schemas.check_schema(df, schema, table)
        if mode == "overwrite":
            self._refuse_self_overwrite(df, table)
        target = self._own_location(table)
        if self.register and (mode == "overwrite" or target is None):
            target = f"{self.base(table)}/{uuid.uuid4().hex}"
        target = target or self.base(table)
        obs = Observation(f"rows_{table.replace('.', '_')}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.format(self.format).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        if self.register:
            self.register_table(table, target)
        return int(obs.get["rows"])

    def append(self, df: DataFrame, table: str) -> int:
        return self.write(df, table, "append")

    def overwrite(self, df: DataFrame, table: str) -> int:
        return self.write(df, table, "overwrite")

    def replace_partitions(self, df: DataFrame, table: str, touched: list[tuple]) -> int:
        """Put ``df`` in place of the ``touched`` partitions (tuples of partition values); return rows written.

        All other partitions keep their files.  ``df`` may read from the table:
        its rows are stored aside first, and a failed replacement can be
        repeated from the same input.
        """
        schema, partition_by = self._declared(table)
        schemas.check_schema(df, schema, table)
        aside, target = f"{new_run_folder(self.spark, 'partitions')}/rows", self.path(table)
        df.write.parquet(aside)
        rows = self.spark.read.schema(schema).parquet(aside)
        found = {tuple(r)[:-1]: r["rows"] for r in rows.groupBy(*partition_by).agg(F.count("*").alias("rows")).collect()}
        if not found.keys() <= set(touched):
            raise ValueError(f"{table}: rows outside of the partitions to replace")
        if found:
            rows.write.format(self.format).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).save(target)
        for values in set(touched) - found.keys():  # a partition that loses all rows becomes an empty file
            folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(partition_by, values))
            rows.limit(0).drop(*partition_by).write.format(self.format).mode("overwrite").save(f"{target}/{folder}")
        if self.register:
            self.register_table(table, target)
        return sum(found.values())

    def registered_location(self, table: str) -> str | None:
        """The path a catalog table is registered at, or None when it is not registered."""
        layer, name = table.split(".", 1)
        if not self.spark.catalog.databaseExists(layer) or not self.spark.catalog.tableExists(f"{layer}.{name}"):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{name}`").collect()
        return next((r["data_type"] for r in rows if r["col_name"] == "Location"), "")

    def _own_location(self, table: str) -> str | None:
        """Where a registering store has the table now, or None; a name that is registered elsewhere is an error."""
        current = self.registered_location(table) if self.register else None
        if current is not None and not f"{_plain(current)}/".startswith(f"{_plain(self.base(table))}/"):
            raise ValueError(f"{table} is registered at {current or 'no place'}, not under {self.base(table)}")
        return current

    def register_table(self, table: str, path: str) -> None:
        """Point the table's name at ``path``, with the declared schema, and forget what Spark knew of its files."""
        layer, name = table.split(".", 1)
        full, current = f"`{layer}`.`{name}`", self._own_location(table)
        schema, partition_by = self._declared(table)
        listed = [(f.name, f.dataType) for f in schema if f.name not in partition_by] + [(c, schema[c].dataType) for c in partition_by]
        if current is not None and [(f.name, f.dataType) for f in self.spark.table(full).schema] != listed:
            self.spark.sql(f"DROP TABLE {full}")  # an external table: its files stay
            current = None
        if current is None:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
            columns = ", ".join(f"`{c}` {kind.simpleString()}" for c, kind in listed)
            partitioned = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            before = self.spark.conf.get(LIST_PARTITIONS)
            self.spark.conf.set(LIST_PARTITIONS, "false")
            try:
                self.spark.sql(f"CREATE TABLE {full} ({columns}) USING {self.format} {partitioned} LOCATION '{path}'")
            finally:
                self.spark.conf.set(LIST_PARTITIONS, before)
        elif _plain(current) != _plain(path):
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(full)

    def create_layer_tables(self) -> list[str]:
        """Create every declared table that does not exist yet, empty and typed."""
        missing = [table for table in schemas.LAYER_TABLES if (self.registered_location(table) is None if self.register else not self.exists(table))]
        for table in missing:
            self.append(self.spark.createDataFrame([], schemas.LAYER_TABLES[table][0]), table)
        return missing
