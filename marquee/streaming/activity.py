"""Streams of phone-sensor readings: filtering, running counts and cubes.

The transforms take any DataFrame, streaming or batch, so the final result of
a stream can be checked against the same function applied to the table.
Counts and cubes run without a watermark: every reading counts however late
it arrives, which keeps state for every key ever seen. That suits small key
sets such as activity labels and phone models; for unbounded keys add a
watermark and a time window instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = ("x", "y", "z")
LEVELS = {0: "gt_model", 1: "gt", 2: "model", 3: "all"}


def borrowed_schema(spark: SparkSession, path: str, fmt: str = "json"):
    """Schema of a batch read of the folder, reused to start a stream over it."""
    return spark.read.format(fmt).load(path).schema


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "json",
                files_per_trigger: int | None = 1) -> DataFrame:
    """A stream over the files of a folder, a given number of new files per trigger."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(path)


def stairs_only(readings: DataFrame) -> DataFrame:
    """Readings whose label mentions stairs, with label, model and times."""
    return (readings.where(F.col("gt").isNotNull() & F.col("gt").contains("stairs"))
            .select("gt", "model", "arrival_time", "creation_time"))


def label_counts(readings: DataFrame) -> DataFrame:
    """All-time readings per label; null is a label of its own."""
    return readings.groupBy("gt").agg(F.count("*").alias("n"))


def cube_means(readings: DataFrame) -> DataFrame:
    """Means of x, y, z over all four groupings of label and model.

    `level` tells a subtotal's null key apart from a real null label.
    """
    agg = readings.cube("gt", "model").agg(
        *[F.avg(m).alias("avg_" + m) for m in MEASURES], F.grouping_id().alias("gid"))
    level = F.element_at(F.create_map(*[F.lit(x) for kv in LEVELS.items() for x in kv]),
                         F.col("gid").cast("int"))
    return agg.select(level.alias("level"), "gt", "model", *["avg_" + m for m in MEASURES])


def history_means(readings: DataFrame) -> DataFrame:
    """Batch means of x, y, z per (label, model)."""
    return readings.groupBy("gt", "model").agg(*[F.avg(m).alias("avg_" + m) for m in MEASURES])


def live_vs_history(live_cube: DataFrame, history: DataFrame) -> DataFrame:
    """Live cube means beside historical means; null keys never match."""
    live = live_cube.select("gt", "model", *[F.col("avg_" + m).alias("live_avg_" + m) for m in MEASURES])
    hist = history.select("gt", "model", *[F.col("avg_" + m).alias("hist_avg_" + m) for m in MEASURES])
    return live.join(hist, ["gt", "model"], "inner")
