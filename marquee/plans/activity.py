"""Streaming jobs over the sensor readings table.

Each job reads the table as a file stream, runs to the end of the available
data with a checkpoint in the shared checkpoint folder, and returns the
result folder as a DataFrame. Restarting a job with the same checkpoint and
output folder continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpointed, scratch_path
from marquee.sources.topics import glob_path
from marquee.streaming import activity, runner
from marquee.tables import read_table, table_path


def readings_stream(spark: SparkSession, data_dir: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """The readings table as a stream, with the schema of a batch read.

    Without a per-trigger file limit each trigger takes every new file, so
    catching up on a large folder is a few big batches rather than one batch
    per file.
    """
    path = table_path(data_dir, "activity")
    schema = read_table(spark, data_dir, "activity").schema
    return activity.file_stream(spark, glob_path(path), schema, "parquet", files_per_trigger)


def activity_stairs_stream(spark: SparkSession, data_dir: str, out_path: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Stream only stair readings, appended to a result folder."""
    out = out_path or scratch_path(spark, "stairs")
    runner.run_append(activity.stairs_only(readings_stream(spark, data_dir)), out,
                      checkpoint or out + "-checkpoint")
    return spark.read.parquet(out)


ACTIVITY_STAIRS_STREAM_SQL = """
SELECT gt, model, arrival_time, creation_time FROM activity WHERE gt IS NOT NULL AND contains(gt, 'stairs')
"""


def activity_label_running_count(spark: SparkSession, data_dir: str, out_path: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """All-time readings per label, rewritten at every trigger."""
    out = out_path or scratch_path(spark, "label-counts")
    runner.run_complete(activity.label_counts(readings_stream(spark, data_dir)), out,
                        checkpoint or out + "-checkpoint")
    return runner.latest_result(spark, out)


ACTIVITY_LABEL_RUNNING_COUNT_SQL = "SELECT gt, COUNT(*) AS n FROM activity GROUP BY gt"


def activity_cube_stream(spark: SparkSession, data_dir: str, out_path: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Mean accelerations over the label x model cube, kept up to date."""
    out = out_path or scratch_path(spark, "cube")
    runner.run_complete(activity.cube_means(readings_stream(spark, data_dir)), out,
                        checkpoint or out + "-checkpoint")
    return runner.latest_result(spark, out)


ACTIVITY_CUBE_STREAM_SQL = """
SELECT CASE GROUPING(gt, model) WHEN 0 THEN 'gt_model' WHEN 1 THEN 'gt' WHEN 2 THEN 'model' ELSE 'all' END
         AS level, gt, model, AVG(x) AS avg_x, AVG(y) AS avg_y, AVG(z) AS avg_z
FROM activity GROUP BY CUBE (gt, model)
"""


def activity_live_vs_history(spark: SparkSession, data_dir: str, out_path: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Live cube means joined with historical means per label and model, which are computed once at the start."""
    out = out_path or scratch_path(spark, "live-vs-history")
    history = checkpointed(activity.history_means(read_table(spark, data_dir, "activity")))
    live = activity.cube_means(readings_stream(spark, data_dir))
    runner.run_complete(activity.live_vs_history(live, history), out,
                        checkpoint or out + "-checkpoint")
    return runner.latest_result(spark, out)


ACTIVITY_LIVE_VS_HISTORY_SQL = """
WITH m AS (SELECT gt, model, AVG(x) AS ax, AVG(y) AS ay, AVG(z) AS az FROM activity GROUP BY gt, model)
SELECT gt, model, ax AS live_avg_x, ay AS live_avg_y, az AS live_avg_z,
       ax AS hist_avg_x, ay AS hist_avg_y, az AS hist_avg_z
FROM m WHERE gt IS NOT NULL AND model IS NOT NULL
"""


def ingest_readings(spark: SparkSession, folder: str, table_name: str, out_path: str,
                    checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None, timeout: float | None = None) -> DataFrame:
    """Append JSON reading files to a named table, one new file per trigger.

    The schema is borrowed from a batch read of the folder. The table lives in
    `out_path`; with the same checkpoint a restarted ingest adds only files it
    has not seen, so no row is lost or repeated.
    """
    schema = activity.borrowed_schema(spark, folder, "json")
    stream = activity.file_stream(spark, folder, schema, "json", 1)
    runner.run_append(stream, out_path, checkpoint, name=None, available_now=available_now,
                      processing_time=processing_time, timeout=timeout)
    return runner.as_view(spark, out_path, table_name)


def poll_label_counts(spark: SparkSession, stream: DataFrame, deliveries: Iterable, name: str = "live_label_counts") -> DataFrame:
    """Readings per label as seen by SQL polls of a live result: (poll, gt, n).

    Each step of `deliveries` makes more readings available to the running
    stream; when they are counted, the result `name` is polled.
    """
    query = runner.run_to_memory(activity.label_counts(stream), name, available_now=False)
    polls = []
    try:
        for number, _ in enumerate(deliveries, 1):
            query.processAllAvailable()
            counts = spark.sql(f"SELECT gt, n FROM {name}")
            polls.append(checkpointed(counts.select(F.lit(number).alias("poll"), "gt", "n")))
    finally:
        query.stop()
    return reduce(DataFrame.unionByName, polls)
