"""Removal of lines that many documents share, which can be undone document by document.

The exact record is a reference table with one row per long line and document that holds it. Lines with
enough references lose all their occurrences except those in the largest doc_id. One cuckoo filter per
shard holds the fingerprints of these frequent lines: most lines of a corpus are rare, and the filter
clears them without a lookup in the exact counts. Adding or removing documents changes the references, and
only lines that become or stop being frequent enter or leave the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import checkpointed
from marquee.tables import read_table

SPACE = b" \t\n\r\x0b\x0c"
MIN_CHARS, MIN_DOCS = 40, 5
#: Parts into which the references of a shard are cut, so that a line of very many documents is spread out.
PIECES = 16
CELLS_PER_BUCKET = 4


class CuckooFilter:
    """Fingerprints of 16-byte keys in two possible buckets each; keys can be removed again.

    Never misses a key that it holds. A full filter passes every key, since the exact counts decide anyway.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells  # uint16, one row per bucket; the last row only tells whether the filter is full

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(keys * 3 // CELLS_PER_BUCKET).bit_length())
        return cls(np.zeros((buckets + 1, CELLS_PER_BUCKET), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, CELLS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self.cells.tobytes()

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        prints = (words[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.int64)
        mask = len(self.cells) - 2
        first = (words[:, 0] & np.uint64(mask)).astype(np.int64)
        return prints, first, first ^ (prints * 0x5BD1E995 & mask)

    def holds(self, keys: list[bytes]) -> np.ndarray:
        if self.cells[-1, 0]:
            return np.ones(len(keys), bool)
        prints, first, second = self._places(keys)
        return ((self.cells[first] == prints[:, None]) | (self.cells[second] == prints[:, None])).any(axis=1)

    def insert(self, keys: list[bytes]) -> None:
        mask = len(self.cells) - 2
        for item, first, second in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            at = first if not self.cells[first].all() else second
            for turn in range(200):
                free = np.flatnonzero(self.cells[at] == 0)
                if len(free):
                    self.cells[at, free[0]] = item
                    break
                out = turn % CELLS_PER_BUCKET
                item, self.cells[at, out] = int(self.cells[at, out]), item
                at ^= item * 0x5BD1E995 & mask
            else:
                self.cells[-1, 0] = 1

    def delete(self, keys: list[bytes]) -> None:
        for item, *places in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for at in places:
                held = np.flatnonzero(self.cells[at] == item)
                if len(held):
                    self.cells[at, held[0]] = 0
                    break


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Name of a line without outer white space and with A-Z lower-cased; none if it is shorter than `min_chars`."""
    if len(line) < min_chars:
        return None
    line = line.strip(SPACE).lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document and distinct long line in it: (line, doc_id). Rows without a doc_id give none."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, owners = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = {line_key(x, min_chars) for x in (text.as_py() or "").encode().split(b"\n")} - {None}
                lines += found
                owners += [doc_id] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), pa.array(owners, pa.int64())], ["line", "doc_id"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(rows, "line binary, doc_id long").distinct())


@dataclass(frozen=True)
class LineIndex:
    """What is known of a corpus: references (line, doc_id), frequent lines (line, keeper), filters (shard, cells)."""

    references: DataFrame
    frequent: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int = MIN_CHARS
    min_docs: int = MIN_DOCS


def empty_index(spark: SparkSession, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> LineIndex:
    return LineIndex(spark.createDataFrame([], "line binary, doc_id long"),
                     spark.createDataFrame([], "line binary, keeper long"),
                     spark.createDataFrame([], "shard int, cells binary"),
                     int(spark.conf.get("spark.sql.shuffle.partitions")), min_chars, min_docs)


def _shard(shards: int):
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int")


def _refreshed(index: LineIndex, references: DataFrame) -> LineIndex:
    """The index over other references: counts anew, filters changed only by lines that cross the threshold."""
    references = checkpointed(references)
    frequent = checkpointed(references.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                            .where(F.col("n") >= index.min_docs).select("line", "keeper"))
    crossed = (frequent.select("line", F.lit(True).alias("now"))
               .join(index.frequent.select("line", F.lit(True).alias("before")), "line", "full_outer")
               .where("now is null or before is null")
               .select(_shard(index.shards).alias("shard"), "line", F.col("now").isNotNull().alias("enters")))

    def updated(key: tuple, held: pa.Table, changes: pa.Table) -> pa.Table:
        lines, enters = changes["line"].to_pylist(), changes["enters"].to_pylist()
        new = [x for x, e in zip(lines, enters, strict=True) if e]
        own = CuckooFilter.from_bytes(held["cells"][0].as_py()) if held.num_rows else CuckooFilter.sized_for(len(new))
        own.delete([x for x, e in zip(lines, enters, strict=True) if not e])
        own.insert(new)
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([own.to_bytes()], pa.binary())})

    filters = checkpointed(index.filters.groupBy("shard").cogroup(crossed.groupBy("shard"))
                           .applyInArrow(updated, "shard int, cells binary"))
    return replace(index, references=references, frequent=frequent, filters=filters)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with further documents; lines that it already has for a doc_id count once."""
    new = line_references(docs, index.min_chars)
    return _refreshed(index, new if index.references.isEmpty() else index.references.union(new).distinct())


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the given doc_ids, as if they had never been added."""
    return _refreshed(index, index.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti").select("line", "doc_id"))


def lines_to_drop(index: LineIndex) -> DataFrame:
    """Lines that each document loses: (doc_id, drops).

    Every shard's filter travels ahead of the shard's references in one sorted stream, so a task holds one
    filter and one batch at a time. What the filter passes is looked up in the frequent lines.
    """
    piece = F.pmod(F.xxhash64("doc_id"), F.lit(PIECES)).cast("int")
    probes = index.references.select(_shard(index.shards).alias("shard"), piece.alias("piece"), "line", "doc_id",
                                     F.lit(None).cast("binary").alias("cells"))
    heads = index.filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece"),
                                 F.lit(None).cast("binary").alias("line"), F.lit(None).cast("long").alias("doc_id"), "cells")

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, own = None, None
        for batch in batches:
            at = np.asarray(batch["shard"])
            starts = np.flatnonzero(np.diff(at, prepend=-1) | np.asarray(batch["cells"].is_valid()))
            for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                if batch["cells"][start].is_valid:
                    shard, own = at[start], CuckooFilter.from_bytes(batch["cells"][start].as_py())
                    start += 1
                if start < stop and shard == at[start]:
                    part = batch.slice(start, stop - start).select(["line", "doc_id"])
                    yield part.filter(pa.array(own.holds(part["line"].to_pylist())))

    likely = (probes.union(heads).repartition("shard", "piece").sortWithinPartitions("shard", "piece", F.col("cells").isNull())
              .mapInArrow(passed, "line binary, doc_id long"))
    return (likely.join(index.frequent, "line").where("doc_id <> keeper")
            .groupBy("doc_id").agg(F.collect_list("line").alias("drops")))


def drop_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """The documents without the lines that the index gives to other documents.

    `text` keeps its other lines in order, joined by line ends. Adds `n_lines`, the lines before (one for a
    null or empty text), and `n_dropped`; columns of these names are replaced. A null text stays null. Rows
    without a doc_id, or whose doc_id the index does not know, keep everything.
    """
    kept = docs.drop("n_lines", "n_dropped", "_drops")
    names, min_chars = kept.columns, index.min_chars
    drops = lines_to_drop(index).select(F.col("doc_id").alias("_doc"), F.col("drops").alias("_drops"))
    joined = kept.join(drops.hint("shuffle_hash"), kept["doc_id"] == drops["_doc"], "left").drop("_doc")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = batch["text"], np.zeros(batch.num_rows, np.int64)
            n_lines = pc.add(pc.count_substring(texts.fill_null(""), "\n"), 1).cast(pa.int64())
            touched = np.flatnonzero(np.asarray(pc.and_(batch["_drops"].is_valid(), texts.is_valid())))
            if len(touched):
                own = texts.to_pylist()
                for i in touched.tolist():
                    lines, gone = own[i].encode().split(b"\n"), set(batch["_drops"][i].as_py())
                    stay = [x for x in lines if line_key(x, min_chars) not in gone]
                    own[i], dropped[i] = b"\n".join(stay).decode(), len(lines) - len(stay)
                texts = pa.array(own, texts.type)
            columns = [texts if name == "text" else batch[name] for name in names]
            yield pa.RecordBatch.from_arrays([*columns, n_lines, pa.array(dropped)], [*names, "n_lines", "n_dropped"])

    return joined.select(*kept.columns, "_drops").mapInArrow(cleaned, T.StructType([
        *kept.schema, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after removing shared lines, and a digest of what stays of each text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_shared_lines(docs, add_documents(empty_index(spark), docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
