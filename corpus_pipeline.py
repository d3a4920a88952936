"""From raw documents to the token ids of a training corpus.

Each stage takes the session, the documents that its predecessor kept, and the
folder of input tables. It returns documents with the same columns; only the
last one returns token ids. Stages are written as Parquet and read again, so a
lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.bpe import encode_documents, read_rank_file
from tillstar.llm.decontaminate import drop_leaking_documents
from tillstar.llm.jobs import read_table
from tillstar.llm.near_duplicates import keep_one_of_each
from tillstar.llm.personal import mask_personal_data
from tillstar.llm.quality import keep_good_documents
from tillstar.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the repetition and length rules."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that carry no benchmark item."""
    return drop_leaking_documents(docs, read_table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked and their length brought up to date."""
    masked = mask_personal_data(docs)
    if "n_chars" not in masked.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(masked.schema["n_chars"].dataType)).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The byte-level BPE tokens of every document."""
    return encode_documents(docs, read_rank_file(), offsets=False)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("personal data masking", without_personal_data),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the token ids."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
