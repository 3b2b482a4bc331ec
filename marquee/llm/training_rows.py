"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether crc32 of the doc_id's decimal text falls into a fold; a null doc_id falls into none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> pa.Table:
    """Columns text and label of at most `most` labelled documents, drawn by hash of doc_id."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(most))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "text", "label")
            .toArrow().sort_by("_id").select(["text", "label"]))
