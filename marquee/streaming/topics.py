"""Streams over message topics: parsing, relaying and windowed word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import utf8_text
from marquee.operators.messages import parse_rating_line, split_words


def rating_line_rows(records: DataFrame) -> DataFrame:
    """Partition, offset and the typed rating parsed from each record's value."""
    lines = records.select("partition", "offset", utf8_text("value").alias("line"))
    return lines.select("partition", "offset", *parse_rating_line("line"))


def relay_rows(records: DataFrame, target_topic: str | None = "relay-out") -> DataFrame:
    """Records re-addressed to a target topic, key and value as UTF-8 text.

    With `target_topic=None` each record keeps a `topic` chosen per row by
    the caller (a `target` column); otherwise every record goes to the fixed
    target.
    """
    topic = F.lit(target_topic) if target_topic is not None else F.col("target")
    return records.select(
        utf8_text("key").alias("key"), utf8_text("value").alias("value"),
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), topic.alias("topic"))


def word_counts(records: DataFrame, window: str = "1 minute",
                watermark: str | None = None) -> DataFrame:
    """Words per tumbling window of the record time, split at every single space.

    Without a watermark every record counts however late, and the state keeps
    every window; pass `watermark` to bound the state when late records may
    be dropped.
    """
    timed = records.select(F.col("timestamp").cast("timestamp").alias("ts"), utf8_text("value").alias("text"))
    if watermark:
        timed = timed.withWatermark("ts", watermark)
    words = timed.select("ts", split_words("text").alias("word"))
    counts = words.groupBy(F.window("ts", window).alias("w"), "word").agg(F.count("*").alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), "word", "n")


def added_word_counts(counts: DataFrame) -> DataFrame:
    """Word counts of several batches added up."""
    return counts.groupBy("window_start", "word").agg(F.sum("n").alias("n"))


def drained_rows(records: DataFrame) -> DataFrame:
    """Record listing: partition, offset, key and value as text, timestamp."""
    return records.select("partition", "offset", utf8_text("key").alias("key"),
                          utf8_text("value").alias("value"),
                          F.col("timestamp").cast("timestamp").alias("timestamp"))
