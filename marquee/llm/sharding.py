"""Assignment of documents to weighted shards by rendezvous hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import number_within
from marquee.tables import read_table


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """Index of the shard that wins the draw for a key.

    Every shard draws a number from the key and its own index, scaled by its weight; the largest wins. A
    further shard takes exactly those keys for which it draws the largest number, and no key moves between
    the others. Shares follow the weights. A null key is a key like any other.
    """
    def draw(shard: int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.ln(unit)).alias("drawn"), F.lit(-shard).alias("index"))

    if len(weights) == 1:
        return F.lit(0)
    return (-F.greatest(*[draw(i, w) for i, w in enumerate(weights)])["index"]).cast("int")


def shard_documents(docs: DataFrame, weights: list[float], next_weight: float = 1.0) -> DataFrame:
    """Shard and place within it of each document, by doc_id alone.

    Adds `shard`, `slot` (0, 1, ... within the shard, by doc_id) and `grown_shard`, the shard that the
    document would have if one more shard of `next_weight` were there. Repeated doc_ids share a shard and
    take a slot each. Columns of these names in `docs` are replaced.
    """
    kept = docs.drop("shard", "slot", "grown_shard", "number")
    placed = (kept.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights))
              .withColumn("grown_shard", rendezvous_shard(F.col("doc_id"), [*weights, next_weight])))
    return (number_within(placed, ["shard"], [F.col("doc_id")], "number")
            .withColumn("slot", F.col("number") - 1).drop("number"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents in equally weighted shards, with their size and the checksum of their text."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_documents(docs, [1.0] * shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
