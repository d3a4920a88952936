"""Remove lines that stand in many documents, such as menus, notices and footers.

Lines are compared by the hash of their key: the line without outer blanks and with
A-Z in lower case. A corpus is taken in batches, and the hashes are kept as levels of
sorted runs (:class:`LineRuns`), each a table bucketed by hash:

* A batch counts the documents of each of its lines, and meets the runs by a merge join.
  Lines that already stand in enough documents are common for good and are left out
  (the anti-join); the others are added as the batch's own run, with their documents
  so far. The greatest number that any run holds for a line is therefore its latest.
* Two runs of one size merge into one of twice the size, so that a line's entry is
  written again only when the corpus has doubled.

The common lines are then looked up in all documents. What a document loses is known
by the places of its lines, and the rest is joined from the stretches between them.

Only built-in functions are used. A line that a third of all documents share is counted
within each task first, and the joins are split by adaptive execution where one line
has very many rows.

Cases: a NULL or empty text is one empty line; blank lines have an empty key and stay;
each row is a document, also one that repeats or has a NULL id; an empty table gives
no rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import scratch_path

#: Batches in which a whole corpus is taken.
BATCHES = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH = ["hash", "second_hash"]


def line_key(line: Column) -> Column:
    """The line as it is compared: A-Z in lower case, no outer blanks."""
    return F.btrim(F.translate(line, _UPPER, _LOWER), F.lit(" \t\n\x0b\f\r"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(keys: Column, least_chars: int) -> Column:
    """Two independent 64-bit hashes per key, or NULL for lines that always stay."""
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= least_chars, F.struct(
        F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("second_hash"))))


class LineRuns:
    """Sorted runs of line hashes with the documents that hold each line.

    On leaving the context the runs' catalog entries go; their files stay in the
    checkpoint folder.
    """

    def __init__(self, spark: SparkSession, least_documents: int, least_chars: int = 1):
        self._spark = spark
        self._least = least_documents
        self._chars = max(1, least_chars)
        # As many as a shuffle has partitions: runs then meet, and are written, without another.
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[tuple[int, str]] = []
        self._tables: list[str] = []

    def __enter__(self) -> LineRuns:
        return self

    def __exit__(self, *error: object) -> None:
        for table in self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _store(self, run: DataFrame) -> str:
        table = f"line_run_{uuid.uuid4().hex}"
        self._tables.append(table)
        (run.write.bucketBy(self._buckets, *_HASH).sortBy(*_HASH)
         .option("path", scratch_path(self._spark, table)).saveAsTable(table))
        return table

    def _compact(self) -> None:
        while len(self._levels) > 1 and self._levels[-1][0] == self._levels[-2][0]:
            (size, newer), (_, older) = self._levels.pop(), self._levels.pop()
            merged = (self._spark.table(older).withColumnRenamed("documents", "before")
                      .join(self._spark.table(newer), _HASH, "full")
                      .select(*_HASH, F.greatest("documents", "before").alias("documents")))
            self._levels.append((2 * size, self._store(merged)))

    def add(self, texts: DataFrame) -> None:
        """Count the lines of new documents (one text column) against the runs."""
        keys = F.array_distinct(F.transform(_lines(texts[texts.columns[0]]), line_key))
        run = (texts.select(F.explode(_hashes(keys, self._chars)).alias("line")).where("line IS NOT NULL").select("line.*")
               .groupBy(*_HASH).agg(F.count("*").alias("documents")))
        self._compact()
        known = []
        for number, (_, table) in enumerate(self._levels):
            known.append(f"known{number}")
            run = run.join(self._spark.table(table).withColumnRenamed("documents", known[-1]), _HASH, "left")
        if known:
            before = reduce(lambda a, b: F.greatest(a, b), (F.coalesce(c, F.lit(0)) for c in known))
            run = run.where(before < self._least).withColumn("documents", F.col("documents") + before)
        self._levels.append((1, self._store(run.select(*_HASH, "documents"))))

    def common(self) -> DataFrame:
        """Hashes of the lines that enough documents hold. Each is found in one run only."""
        runs = (self._spark.table(table) for _, table in self._levels)
        return reduce(DataFrame.union, runs).where(F.col("documents") >= self._least).select(*_HASH)


def drop_common_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1,
                      id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that at least ``least_documents`` documents hold.

    Returns the id, ``n_lines`` (before), ``n_dropped`` and the ``text`` that is left.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("own"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("row"))
    with LineRuns(spark, least_documents, least_chars) as runs:
        for batch in range(batches):
            runs.add(rows.where(F.pmod("row", F.lit(batches)) == batch).select("text"))
        common = runs.common().checkpoint()
    # Equal rows share a number and lose the same places.
    keys = F.transform(_lines(F.col("text")), line_key)
    places = (rows.select("row", F.posexplode(_hashes(keys, max(1, least_chars))).alias("place", "line"))
              .where("line IS NOT NULL").select("row", "place", "line.*").join(common, _HASH)
              .groupBy("row").agg(F.sort_array(F.collect_set("place")).alias("places")))
    return rows.join(places, "row", "left").withColumn("lines", _lines(F.col("text"))).select(
        F.col("own").alias(id_col), F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(_without(F.col("lines"), F.col("places"))).alias("text"))


def _without(lines: Column, places: Column) -> Column:
    """The lines outside the given places, joined again."""
    edges = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    stretches = F.zip_with(
        F.slice(edges, 1, F.size(edges) - 1), F.slice(edges, 2, F.size(edges) - 1),
        lambda before, after: F.slice(lines, before + 2, after - before - 1))
    return F.array_join(F.flatten(stretches), "\n")
