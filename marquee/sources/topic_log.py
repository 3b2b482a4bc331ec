"""A message log in plain files that streams read from and write to without a broker.

`segments/` holds records as Parquet files; `commits/` holds one small JSON file per finished write. A commit
lists the segments it adds and, per topic and partition, the offset that comes next. Only committed records
exist for readers, so a write that fails leaves nothing behind, and a batch that is sent again is recognised
by its number and dropped. One query or job writes to a log at a time; any number may read it.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, DataSourceStreamArrowWriter, DataSourceStreamReader, InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.streaming import StreamingQuery

from marquee.sources.topics import RECORD_SCHEMA

Offsets = dict[str, dict[str, int]]
PLACE = ["topic", "partition", "offset"]


@dataclass
class Segment(InputPartition):
    """Records of one topic partition in one file: offsets `first` to `last`, stored less `shift`.

    `after` is where the log ended before, so that a reader can tell a missing segment from offsets that
    never existed.
    """

    file: str
    topic: str
    partition: int
    first: int
    last: int
    shift: int = 0
    after: int = 0


@dataclass
class Written(WriterCommitMessage):
    task: int
    file: str
    segments: list[Segment]


@dataclass
class LogFiles:
    path: str
    _seen: dict[str, dict] = field(default_factory=dict)

    def place(self, *names: str) -> tuple[fs.FileSystem, str]:
        files, root = fs.FileSystem.from_uri(self.path)
        return files, posixpath.join(root, *names)

    def commits(self) -> list[dict]:
        """All commits, oldest first; each is read once."""
        files, folder = self.place("commits")
        listed = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        names = sorted(x.base_name for x in listed if x.base_name.endswith(".json"))
        for name in names:
            if name not in self._seen:
                with files.open_input_stream(posixpath.join(folder, name)) as source:
                    self._seen[name] = json.loads(source.read())
        return [self._seen[name] for name in names]

    def newest(self) -> dict:
        return (self.commits() or [{"version": -1, "segments": [], "ends": {}, "batches": {}}])[-1]

    def segments(self) -> list[Segment]:
        found = [Segment(**x) for commit in self.commits() for x in commit["segments"]]
        return sorted(found, key=lambda s: (s.topic, s.partition, s.first))

    def add(self, written: list[Written], writer: str | None, batch: int | None) -> None:
        """Make written files part of the log, in the order of their tasks."""
        state = self.newest()
        if writer is not None and state["batches"].get(writer, -1) >= batch:
            self.remove(written)
            return
        ends = {topic: dict(parts) for topic, parts in state["ends"].items()}
        added = []
        for part in (s for w in sorted(written, key=lambda w: w.task) for s in w.segments):
            parts = ends.setdefault(part.topic, {})
            end = parts.get(str(part.partition), 0)
            shift = end if part.shift else 0
            part = replace(part, first=part.first + shift, last=part.last + shift, shift=shift, after=end)
            if part.first < end:
                raise ValueError(f"offset {part.first} of {part.topic}/{part.partition} is already taken; the log ends at {end}")
            parts[str(part.partition)] = part.last + 1
            added.append(asdict(part))
        batches = state["batches"] | ({writer: batch} if writer is not None else {})
        commit = {"version": state["version"] + 1, "segments": added, "ends": ends, "batches": batches}
        files, folder = self.place("commits")
        files.create_dir(folder)
        draft = posixpath.join(folder, uuid.uuid4().hex + ".draft")
        with files.open_output_stream(draft) as sink:
            sink.write(json.dumps(commit).encode())
        files.move(draft, posixpath.join(folder, f"{commit['version']:012d}.json"))

    def remove(self, written: list[Written]) -> None:
        """Delete files of a write that did not become part of the log."""
        for part in written:
            files, path = self.place("segments", part.file)
            files.delete_file(path)

    def records(self, part: Segment, columns: list[str]) -> Iterator[pa.RecordBatch]:
        files, path = self.place("segments", part.file)
        wanted = ((ds.field("topic") == part.topic) & (ds.field("partition") == part.partition)
                  & (ds.field("offset") >= part.first - part.shift) & (ds.field("offset") <= part.last - part.shift))
        rows = ds.dataset(path, filesystem=files, format="parquet")
        for batch in rows.to_batches(columns=columns, filter=wanted, batch_size=1000, batch_readahead=1, use_threads=False):
            if part.shift and "offset" in columns:
                at = columns.index("offset")
                batch = batch.set_column(at, "offset", pc.add(batch["offset"], part.shift))
            yield batch


class _Writes:
    """Write the records of one task to a file of their own.

    Records with an `offset` keep it. Others are numbered from 0 within the file and topic partition, and
    the commit moves them behind the end of the log.
    """

    def __init__(self, path: str, writer: str | None = None):
        self.log, self.writer = LogFiles(path), writer

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        name, sink, ranges = uuid.uuid4().hex + ".parquet", None, {}
        files, path = self.log.place("segments", name)
        numbered = False
        try:
            for batch in iterator:
                if not batch.num_rows:
                    continue
                if batch["topic"].null_count or batch["partition"].null_count:
                    raise ValueError("a record needs a topic and a partition")
                numbered = "offset" not in batch.schema.names
                places = batch.select(["topic", "partition"]).to_pandas().groupby(["topic", "partition"]).indices
                offsets = np.zeros(batch.num_rows, np.int64) if numbered else batch["offset"].to_numpy(zero_copy_only=False)
                for key, rows in places.items():
                    first, last = ranges.get(key, (None, -1))
                    if numbered:
                        offsets[rows] = last + 1 + np.arange(len(rows))
                    elif (np.diff(offsets[rows], prepend=last) <= 0).any():
                        raise ValueError(f"offsets of {key[0]}/{key[1]} do not rise")
                    ranges[key] = int(offsets[rows[0]]) if first is None else first, int(offsets[rows[-1]])
                if numbered:
                    batch = batch.append_column("offset", pa.array(offsets))
                if sink is None:
                    files.create_dir(posixpath.dirname(path))
                    sink = pq.ParquetWriter(path, batch.schema, filesystem=files)
                sink.write_batch(batch)
        except BaseException:
            if sink is not None:
                sink.close()
                files.delete_file(path)
            raise
        if sink is None:
            return Written(0, name, [])
        sink.close()
        parts = [Segment(name, topic, int(number), first, last, int(numbered)) for (topic, number), (first, last) in ranges.items()]
        return Written(TaskContext.get().partitionId(), name, parts)

    def commit(self, messages: list[Written | None], batchId: int | None = None) -> None:
        self.log.add([m for m in messages if m and m.segments], self.writer, batchId)

    def abort(self, messages: list[Written | None], batchId: int | None = None) -> None:
        self.log.remove([m for m in messages if m and m.segments])


class BatchWriter(_Writes, DataSourceArrowWriter):
    pass


class StreamWriter(_Writes, DataSourceStreamArrowWriter):
    pass


class BatchReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.log, self.columns = LogFiles(path), columns

    def partitions(self) -> list[Segment]:
        return self.log.segments()

    def read(self, partition: Segment | None) -> Iterator[pa.RecordBatch]:
        # Spark reads an empty log as one partition without a segment.
        return self.log.records(partition, self.columns) if partition else iter(())


class StreamReader(DataSourceStreamReader):
    """Reads each topic partition from its saved offset on, a task per segment."""

    def __init__(self, path: str, columns: list[str], topics: list[str] | None, starting: Offsets | None, fail_on_loss: bool):
        self.log, self.columns, self.topics, self.starting, self.fail_on_loss = LogFiles(path), columns, topics, starting, fail_on_loss

    def initialOffset(self) -> Offsets:
        if self.starting is not None:
            return self.starting
        begins: Offsets = {}
        for part in self.log.segments():
            begins.setdefault(part.topic, {}).setdefault(str(part.partition), part.after)
        return begins

    def latestOffset(self) -> Offsets:
        return {topic: parts for topic, parts in self.log.newest()["ends"].items() if self.topics is None or topic in self.topics}

    def partitions(self, start: Offsets, end: Offsets) -> list[Segment]:
        stored: dict[tuple[str, str], list[Segment]] = {}
        for part in self.log.segments():
            stored.setdefault((part.topic, str(part.partition)), []).append(part)
        planned = []
        for topic, number, stop in ((t, p, stop) for t, parts in end.items() for p, stop in parts.items()):
            at = start.get(topic, {}).get(number, 0)
            lost = at > stop
            for part in stored.get((topic, number), []):
                if part.last >= at and part.first < stop:
                    lost |= part.after > at
                    planned.append(replace(part, first=max(part.first, at), last=min(part.last, stop - 1)))
                    at = part.last + 1
            if (lost or at < stop) and self.fail_on_loss:
                raise ValueError(f"records of {topic}/{number} before offset {stop} are gone; allow data loss to go on without them")
        return planned

    def read(self, partition: Segment) -> Iterator[pa.RecordBatch]:
        return self.log.records(partition, self.columns)


class TopicLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self) -> T.StructType:
        return RECORD_SCHEMA

    def reader(self, schema: T.StructType) -> BatchReader:
        return BatchReader(self.options["path"], schema.names)

    def streamReader(self, schema: T.StructType) -> StreamReader:
        return StreamReader(self.options["path"], schema.names, json.loads(self.options.get("topics", "null")),
                            json.loads(self.options.get("startingOffsets", "null")), self.options.get("failOnDataLoss", "true") == "true")

    def writer(self, schema: T.StructType, overwrite: bool) -> BatchWriter:
        return BatchWriter(self.options["path"])

    def streamWriter(self, schema: T.StructType, overwrite: bool) -> StreamWriter:
        return StreamWriter(self.options["path"], self.options["writer"])


def append_records(records: DataFrame, path: str) -> None:
    """Append stored records to a log under their own offsets; copies of a record count once."""
    records.sparkSession.dataSource.register(TopicLog)
    # Equal places fall into one range, so dropping copies needs no shuffle of its own.
    once = records.repartitionByRange(*PLACE).dropDuplicates(PLACE).sortWithinPartitions(*PLACE)
    once.write.format("topic_log").mode("append").option("path", path).save()


def read_log(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """All records of a log."""
    spark.dataSource.register(TopicLog)
    return spark.read.format("topic_log").schema(schema).option("path", path).load()


def stream_log(spark: SparkSession, path: str, topics: list[str] | None = None, starting: Offsets | None = None,
               fail_on_data_loss: bool = True, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """A log as a stream, from its beginning or from an offset per topic and partition.

    Partitions that `starting` leaves out begin at offset 0. A restarted query goes on at its saved offsets;
    if records after them are gone, it fails, or goes on with what is left.
    """
    spark.dataSource.register(TopicLog)
    reader = (spark.readStream.format("topic_log").schema(schema).option("path", path).option("topics", json.dumps(topics))
              .option("startingOffsets", json.dumps(starting)).option("failOnDataLoss", str(fail_on_data_loss).lower()))
    return reader.load()


def write_log(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append everything a stream has to a log, each record once, also across failures and restarts.

    The stream needs the columns `topic` and `partition`; offsets follow on from those in the log.
    """
    stream.sparkSession.dataSource.register(TopicLog)
    return (stream.writeStream.format("topic_log").option("path", path).option("writer", checkpoint)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def offsets_since(records: DataFrame, since: str) -> Offsets:
    """Per topic and partition, the first offset with a timestamp of `since` or later; without one, the end."""
    late = F.when(F.col("timestamp") >= F.lit(since).cast("timestamp"), F.col("offset"))
    found: Offsets = {}
    # One row per topic partition, as a broker would answer.
    for r in records.groupBy("topic", "partition").agg(F.coalesce(F.min(late), F.max("offset") + 1).alias("first")).collect():
        found.setdefault(r["topic"], {})[str(r["partition"])] = r["first"]
    return found
