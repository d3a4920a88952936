"""Warehouse databases: parquet tables at known paths, registered in the catalog.

Each table is an external parquet table at ``<location>/<table>``, registered
as ``<database>.<table>``, so SQL and views can name it and a new session can
register the same files again. Writes go to the path; the catalog entry is
created once and refreshed after every write.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillstar.schemas import ddl


class Warehouse:
    """One catalog database whose tables live under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        """True when the table is registered or its files exist."""
        if self.spark.catalog.tableExists(f"{self.database}.{table}"):
            return True
        try:
            self.spark.read.format("parquet").load(self.path(table)).schema
        except AnalysisException:
            return False
        return True

    def partition_columns(self, table: str) -> list[str]:
        cols = self.spark.catalog.listColumns(f"{self.database}.{table}")
        return [c.name for c in cols if c.isPartition]

    def _register(self, table: str, schema: StructType | None = None,
                  partition_by: list[str] | None = None) -> None:
        """Make the catalog agree with the files. A new partitioned table gets its
        declared schema, since it may not have a file to take one from."""
        if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            columns = f"({ddl(schema)}) " if schema and partition_by else ""
            parts = f"PARTITIONED BY ({', '.join(partition_by)}) " if columns else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} {columns}"
                           f"USING parquet {parts}LOCATION '{self.path(table)}'")
        if self.partition_columns(table):
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)} SYNC PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def table(self, table: str, refresh: bool = False) -> DataFrame:
        """Read a table, registering its files first if the catalog lacks it.

        Writes through :meth:`write` refresh the entry themselves; pass
        ``refresh`` to pick up files written by another session.
        """
        if refresh or not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            self._register(table)
        return self.spark.table(self.name(table))

    def write(self, df: DataFrame, table: str, mode: str = "overwrite",
              partition_by: list[str] | None = None,
              replace_partitions: bool = False) -> None:
        """Write ``df`` as the table's files and register the table.

        ``replace_partitions`` overwrites only the partitions present in
        ``df`` (dynamic partition overwrite), which makes per-batch writes
        safe to replay.
        """
        writer = df.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if replace_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save(self.path(table))
        self._register(table, df.schema, partition_by)

    def write_partition(self, df: DataFrame, table: str, column: str, value: str | int,
                        partition_by: list[str] | None = None) -> None:
        """Replace the partition ``column = value`` by ``df``, also when ``df`` is empty.

        ``df`` lacks ``column``; ``partition_by`` names further partition
        columns below it. Writing the same partition again changes nothing.
        """
        below = partition_by or []
        writer = df.write.mode("overwrite").format("parquet")
        if below:
            writer = writer.partitionBy(*below)
        place = f"{self.path(table)}/{column}={quote(str(value), safe=' ')}"
        writer.save(place)
        if not below and self.spark.catalog.tableExists(f"{self.database}.{table}"):
            # Only the new partition is listed, however many there are.
            literal = value if isinstance(value, int) else "'" + value.replace("'", "\\'") + "'"
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS "
                           f"PARTITION ({column} = {literal}) LOCATION '{place}'")
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")
            return
        kind = LongType() if isinstance(value, int) else StringType()
        fields = [f for f in df.schema.fields if f.name not in below]
        schema = StructType([*fields, StructField(column, kind), *(df.schema[c] for c in below)])
        self._register(table, schema, [column, *below])

    def create_if_absent(self, table: str, schema: StructType,
                         partition_by: list[str] | None = None) -> bool:
        """Create an empty table with ``schema`` unless it exists; True if created."""
        if self.exists(table):
            self._register(table)
            return False
        writer = self.spark.createDataFrame([], schema).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl(schema)}) "
                       f"USING parquet{parts} LOCATION '{self.path(table)}'")
        return True
