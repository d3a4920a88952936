"""Delimited text masters: header line, comma separator, CRLF line ends, and
double-quoted fields (inner quotes doubled) wherever a value needs it.

Values survive a write/read round trip unchanged: blanks are not trimmed, and
NULL is written as an empty field while an empty string is written as ``""``.
Spark's CSV reader maps both spellings to the same value, so the reader asks
for quoted empty fields as a marker and turns the marker back into ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Stand-in the reader gives a quoted empty field, before it is mapped to "".
_EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_master_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as a folder of delimited files, each with its own header."""
    out = df.repartition(files) if files else df
    (out.write.mode("overwrite").options(**_COMMON)
     .option("lineSep", "\r\n").option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def read_master_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read delimited master files with a declared schema, bound by position
    (header names are ignored); multi-line quoted values are supported."""
    raw = (spark.read.options(**_COMMON)
           .option("multiLine", "true").option("enforceSchema", "true")
           .option("nullValue", "").option("emptyValue", _EMPTY_MARKER)
           .option("mode", "FAILFAST")
           .schema(schema).csv(path))
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c == _EMPTY_MARKER, F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)
