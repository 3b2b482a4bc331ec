"""From raw documents to tokens: five stages, each written to Parquet and read again by the next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import decode_documents, encode_documents
from marquee.llm.decontamination import drop_contaminated
from marquee.llm.line_dedup import add_documents, drop_shared_lines, empty_index
from marquee.llm.near_duplicates import keep_one_per_group
from marquee.llm.quality_rules import keep_good_documents
from marquee.session import scratch_path
from marquee.tables import read_table, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned quality rules let through."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that they share with many others; `n_chars` follows the text."""
    cleaned = drop_shared_lines(docs, add_documents(empty_index(spark), docs)).select(docs.columns)
    return cleaned.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(docs, path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result goes to the shared scratch folder."""
    path = table_path(data_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, spark.read.parquet(path), data_dir)
        path = scratch_path(spark, "stage")
        result.write.parquet(path)
    return spark.read.parquet(path)
