"""One callable per text job, taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as parquet: ``documents`` (doc_id, text),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text). Every job
covers all rows and whole texts and returns one row per document or page,
unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.archives import read_archives, write_archives
from tillstar.llm.bpe import read_rank_file, round_trip_digests
from tillstar.llm.common_lines import drop_common_lines
from tillstar.llm.decontaminate import find_leaks
from tillstar.llm.licences import find_licences
from tillstar.llm.main_text import extract_main_text
from tillstar.llm.near_duplicates import find_near_duplicates
from tillstar.llm.ngrams import score, train
from tillstar.llm.personal import find_personal_data
from tillstar.llm.quality import measure_quality
from tillstar.llm.repeats import remove_repeats
from tillstar.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the keep-or-reject verdict of every document."""
    return measure_quality(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token counts and round-trip digests of every document."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), read_rank_file())


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers of every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document and notices recognised in it."""
    return find_licences(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it carries."""
    return find_leaks(read_table(spark, data_dir, "documents"),
                      read_table(spark, data_dir, "benchmark"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    found = read_archives(spark, path).where("gap_reason IS NULL")
    number = r"([0-9-]+)>"
    return found.select(
        F.expr(f"try_cast(regexp_extract(record_id, r'{number}', 1) AS long)").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.expr(f"try_cast(regexp_extract(refers_to, r'{number}', 1) AS long)").alias("refers_to"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, without menus, notices and comments."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; one in seven is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2,
                          F.lit(False))
    scored = score(docs, train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def document_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten documents share."""
    return drop_common_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
