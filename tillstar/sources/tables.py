"""Parquet inputs of the warehouse, one table per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar import schemas

# Expected columns of each input table, used to select (and so prune) the
# columns every job reads.
INPUT_COLUMNS = {
    "product_master": [f.name for f in schemas.RAW_PRODUCTS.fields],
    "customer_master": [f.name for f in schemas.CUSTOMERS.fields],
    "product_changes": [f.name for f in schemas.PRODUCT_CHANGES.fields],
    "txn_feed": [f.name for f in schemas.TXN_FEED.fields],
    "feed_lines": [f.name for f in schemas.FEED_LINES.fields],
    "feed_files": [f.name for f in schemas.FEED_FILES.fields],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; known tables are projected to their columns."""
    df = spark.read.parquet(table_path(folder, name))
    cols = INPUT_COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Sources:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
