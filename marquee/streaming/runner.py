"""Running streaming queries with checkpoints.

Append-only results go to a Parquet file sink, which together with the
checkpoint gives exactly-once output across restarts. Aggregates go to a folder
of their own for every attempt at a micro-batch, and a batch counts from the
moment its attempt is listed as finished: readers never see half a result, and
a batch that is run again is not counted twice. Every query gets its own
checkpoint folder; the shuffle partition count of a stateful query is fixed by
its first run, so set it before the first start.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Summaries of so many batches are merged into one, and so many of these again.
FAN_IN = 10


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def _finish(query: StreamingQuery, available_now: bool, timeout: float | None) -> StreamingQuery:
    if available_now:
        query.awaitTermination(timeout)
    elif timeout is not None:
        query.awaitTermination(timeout)
        query.stop()
    return query


def run_append(stream: DataFrame, out_path: str, checkpoint: str, name: str | None = None,
               available_now: bool = True, processing_time: str | None = None,
               timeout: float | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append every new row to a file sink; restartable from `checkpoint`.

    By default the query reads everything available and stops. With
    `processing_time` it runs on that interval until `timeout` seconds pass.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    query = _trigger(writer, available_now and not processing_time, processing_time).start()
    return _finish(query, available_now and not processing_time, timeout)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", name: str | None = None,
                available_now: bool = True, processing_time: str | None = None,
                timeout: float | None = None) -> StreamingQuery:
    """Hand each micro-batch (with its id) to `handle`; restartable from `checkpoint`."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    query = _trigger(writer, available_now and not processing_time, processing_time).start()
    return _finish(query, available_now and not processing_time, timeout)


def _store(rows: DataFrame, out_path: str, batch_id: int, level: int = 0) -> str:
    place = f"merges={level}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"
    rows.write.parquet(f"{out_path}/rows/{place}")
    rows.sparkSession.range(1).coalesce(1).write.parquet(f"{out_path}/finished/{place}")
    return place


def _finished(spark: SparkSession, out_path: str, level: int | None = None, after: int = -1, fan_in: int = FAN_IN) -> list[str]:
    """Folders that hold all finished batches behind `after`, each batch once, in merges up to `level`."""
    schema = "id long, merges int, batch long, attempt string"
    listed = spark.read.schema(schema).parquet(out_path + "/finished").where(F.col("batch") > after)
    if level is not None:
        listed = listed.where(F.col("merges") <= level)
    # A few rows per level; widest merges first, so that what they contain is passed over.
    rows = listed.groupBy("merges", "batch").agg(F.min("attempt").alias("attempt")).orderBy(F.desc("merges"), F.desc("batch")).collect()
    taken: list[tuple[int, int]] = []
    places = []
    for r in rows:
        if not any(first < r["batch"] <= last for first, last in taken):
            if r["merges"]:
                taken.append((r["batch"] - fan_in ** r["merges"], r["batch"]))
            places.append(f"merges={r['merges']}/batch={r['batch']}/attempt={r['attempt']}")
    return places


def _read(spark: SparkSession, out_path: str, places: list[str]) -> DataFrame:
    return spark.read.parquet(*(f"{out_path}/rows/{place}" for place in places))


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _merging(out_path: str, combine: Callable[[DataFrame], DataFrame], fan_in: int = FAN_IN) -> Callable[[SparkSession, int, str], None]:
    """Merge the summaries of finished batches whenever a multiple of `fan_in` is complete."""
    made: set[str] = set()
    replaced: set[str] = set()

    def merge(spark: SparkSession, batch_id: int, place: str) -> None:
        made.add(place)
        if (batch_id + 1) % fan_in:
            return
        # The batch that merged these is over and never runs again, and readers have had time to finish.
        for old in replaced:
            _delete(spark, f"{out_path}/finished/{old}")
            _delete(spark, f"{out_path}/rows/{old}")
        replaced.clear()
        level = 0
        while (batch_id + 1) % fan_in ** (level + 1) == 0:
            parts = _finished(spark, out_path, level, batch_id - fan_in ** (level + 1), fan_in)
            made.add(_store(combine(_read(spark, out_path, parts)), out_path, batch_id, level + 1))
            replaced.update(made.intersection(parts))
            made.difference_update(parts)
            level += 1

    return merge


def _storing(out_path: str, summarise: Callable[[DataFrame], DataFrame] | None,
             show: Callable[[DataFrame, int], None] | None,
             combine: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    merge = _merging(out_path, combine) if combine else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = summarise(batch) if summarise else batch
        if show is None:
            place = _store(result, out_path, batch_id)
        else:
            # Two outputs from one batch: keep it so the result is not computed twice.
            result.persist()
            try:
                place = _store(result, out_path, batch_id)
                show(result, batch_id)
            finally:
                result.unpersist()
        if merge:
            merge(batch.sparkSession, batch_id, place)
    return handle


def run_complete(aggregate: DataFrame, out_path: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True, processing_time: str | None = None,
                 timeout: float | None = None,
                 show: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Write a streaming aggregate's complete result at each trigger; read it with `latest_result`.

    Suits small results. `show`, if given, also receives each batch.
    """
    return run_batches(aggregate, _storing(out_path, None, show), checkpoint, "complete", name, available_now,
                       processing_time, timeout)


def run_partial(stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str,
                combine: Callable[[DataFrame], DataFrame] | None = None, name: str | None = None, available_now: bool = True, processing_time: str | None = None,
                timeout: float | None = None,
                show: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Write a summary of each micro-batch alone; read all of them with `partial_results` and add them up.

    Nothing is kept in state, however many keys there are and however late a row arrives. With `combine`,
    which adds up summaries, ten finished batches become one, and ten of these again, so that few folders
    remain. Merged folders are deleted one merge later; those of an earlier run stay, but are not read.
    """
    return run_batches(stream, _storing(out_path, summarise, show, combine), checkpoint, "append", name, available_now,
                       processing_time, timeout)


def latest_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest complete result that `run_complete` has written to `out_path`."""
    return _read(spark, out_path, _finished(spark, out_path)[:1])


def partial_results(spark: SparkSession, out_path: str, fan_in: int = FAN_IN) -> DataFrame:
    """The summaries of all finished micro-batches that `run_partial` has written, merged or not, each once."""
    return _read(spark, out_path, _finished(spark, out_path, fan_in=fan_in))


def run_to_memory(stream: DataFrame, name: str, output_mode: str = "complete",
                  checkpoint: str | None = None, available_now: bool = True,
                  processing_time: str | None = None, timeout: float | None = None) -> StreamingQuery:
    """Keep a small live result as an in-memory table named `name`, queryable with SQL.

    The table lives in the driver, so this suits small results such as a few
    aggregated keys; large results belong in a file sink.
    """
    writer = stream.writeStream.format("memory").queryName(name).outputMode(output_mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    query = _trigger(writer, available_now and not processing_time, processing_time).start()
    return _finish(query, available_now and not processing_time, timeout)


def print_batch(rows: int = 20) -> Callable[[DataFrame, int], None]:
    """A batch handler that prints the first rows of each batch, like the console sink."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)
    return show


def as_view(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Register a sink folder as a named view, queryable with SQL."""
    table = spark.read.parquet(path)
    table.createOrReplaceTempView(name)
    return spark.table(name)
