"""Exact search for the largest inner products between vectors.

Vectors are rotated so that their first components carry most of the length (the right singular vectors of all
of them). Blocks of vectors of similar length are searched from the longest vector down. A partial sum over the
first rotated components, plus the most that the rest can add by the Cauchy-Schwarz inequality, rules out most
vectors before their product is formed. Products that remain are computed in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.vectors import added_up, as_matrix, whole_vectors
from marquee.session import checkpointed
from marquee.tables import read_table

K = 5
#: Vectors that are compared in one group: candidates of a block, and queries of a chunk.
BLOCK, CHUNK = 16384, 32768
#: Of the longest vectors, so many are shown to every query first, to start with a useful bound.
HEAD = 1024
#: Vectors and pairs that are looked at together inside a task.
STEP, PAIRS = 1024, 1 << 15
#: Bounds are widened by this share of the lengths, more than rounding can take away.
SLACK = 1e-9


def rotation(vectors: DataFrame) -> np.ndarray:
    """Right singular vectors (columns) of all vectors `x`, by falling singular value."""
    def product(batch: pa.RecordBatch) -> np.ndarray:
        x = as_matrix(batch["x"]).astype(float)
        return x.T @ x

    total = added_up(vectors.select("x"), product)
    return np.linalg.eigh(total.reshape(int(len(total) ** 0.5), -1))[1][:, ::-1]


class Search:
    """The best products found so far of some queries, and what a further product must reach."""

    def __init__(self, queries: np.ndarray, turn: np.ndarray, keep: int, least: np.ndarray | None = None):
        self.queries, self.turn, self.keep = queries, turn, keep
        self.turned = queries.astype(float) @ turn
        size = turn.shape[1]
        self.cuts = sorted({size // 4, size // 2, size - size // 4} - {0}) or [size]
        self.lengths = np.linalg.norm(self.turned, axis=1)
        self.rests = [np.linalg.norm(self.turned[:, cut:], axis=1) for cut in self.cuts]
        self.least = np.full(len(queries), -np.inf) if least is None else least.astype(float)
        self.found = np.zeros((3, 0), np.int64)

    def look_at(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Search vectors `x`, which come by falling length."""
        for start in range(0, len(x), STEP):
            part, names = x[start:start + STEP], ids[start:start + STEP]
            turned = part.astype(float) @ self.turn
            lengths = np.linalg.norm(turned, axis=1)
            live = np.flatnonzero(self.lengths * lengths.max() * (1 + SLACK) >= self.least)
            if not len(live):
                break
            for at in range(0, len(live), STEP):
                self._compare(live[at:at + STEP], names, part, turned, lengths)

    def _compare(self, some: np.ndarray, names: np.ndarray, part: np.ndarray, turned: np.ndarray, lengths: np.ndarray) -> None:
        sums, before = np.zeros((len(some), len(part))), 0
        for cut, rests in zip(self.cuts, self.rests, strict=True):
            sums += self.turned[some, before:cut] @ turned[:, before:cut].T
            most = np.outer(rests[some], np.linalg.norm(turned[:, cut:], axis=1)) + SLACK * np.outer(self.lengths[some], lengths)
            rows, places = np.nonzero(sums + most >= self.least[some, None])
            before = cut
            if len(rows) < sums.size // 50:
                break
        scores = [np.einsum("ij,ij->i", self.queries[some[rows[at:at + PAIRS]]], part[places[at:at + PAIRS]])
                  for at in range(0, len(rows), PAIRS)]
        self._add(np.stack([some[rows], np.concatenate([np.zeros(0, np.int64), *scores]), names[places]]))

    def _add(self, new: np.ndarray) -> None:
        """Keep each query's best, ties by the smaller id, and raise what it takes to join them."""
        every = np.concatenate([self.found, new[:, new[1] >= self.least[new[0]]]], axis=1)
        every = every[:, np.lexsort((every[2], -every[1], every[0]))]
        first = np.searchsorted(every[0], every[0])
        place = np.arange(every.shape[1]) - first
        self.found = every[:, place < self.keep]
        last = every[:, place == self.keep - 1]
        self.least[last[0]] = np.maximum(self.least[last[0]], last[1])


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query vector, its k largest inner products, ties by smaller id.

    Both tables hold (vec_id, x) with whole components. A vector of the query's own id is no answer. Rows
    without an id take no part, and repeated rows count once. Fewer rows than k come back only where there are
    fewer vectors. Products must fit in 64 bits.
    """
    spark, keep = vectors.sparkSession, k + 1
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    # Equal vectors tie, so none but the lowest ids of each can be an answer.
    copy = F.dense_rank().over(Window.partitionBy("x").orderBy("vec_id"))
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c))
    kept = checkpointed(vectors.where("vec_id is not null").withColumn("copy", copy).where(F.col("copy") <= keep)
                        .dropDuplicates(["x", "vec_id"]).select("vec_id", "x", length.alias("length")))
    head = kept.orderBy(F.col("length").desc(), "vec_id").limit(HEAD).toArrow()
    if not head.num_rows:
        return spark.createDataFrame([], schema)
    if np.asarray(head["length"])[0] ** 2 >= 2.0 ** 63:
        raise OverflowError("inner products do not fit in 64 bits")
    turn, head_ids, head_x = rotation(kept), np.asarray(head["vec_id"]), as_matrix(head["x"])

    # Vectors of one band differ in length by less than a ninth; large bands are cut into blocks.
    band = F.when(F.col("length") > 0, F.floor(F.log2("length") * 8)).otherwise(-1).cast("int")
    bands = {row["band"]: -(-row["rows"] // BLOCK) for row in kept.groupBy(band.alias("band")).agg(F.count("*").alias("rows")).collect()}
    longest = np.array([2.0 ** ((b + 1) / 8) if b >= 0 else 0.0 for b in bands])
    blocks = F.create_map(*[F.lit(n) for pair in bands.items() for n in pair])[band]
    candidates = kept.select("vec_id", "x", band.alias("band"), F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every query with the blocks that it must see and the least product of interest."""
        for batch in batches:
            if not batch.num_rows:
                continue
            search = Search(as_matrix(batch["x"]), turn, keep)
            search.look_at(head_ids, head_x)
            for (b, count), most in zip(bands.items(), longest, strict=True):
                near = np.flatnonzero(search.lengths * most * (1 + SLACK) >= search.least)
                for block in range(count):
                    yield pa.RecordBatch.from_arrays(
                        [batch["vec_id"].take(near), batch["x"].take(near), pa.array(search.least[near]),
                         pa.array(np.full(len(near), b, np.int32)), pa.array(np.full(len(near), block, np.int32))],
                        ["query_id", "x", "least", "band", "block"])

    asked = queries.where("vec_id is not null").dropDuplicates(["vec_id", "x"])
    chunks = -(-asked.count() // CHUNK) or 1
    asked = (asked.select("vec_id", "x").mapInArrow(visits, "query_id bigint, x array<bigint>, least double, band int, block int")
             .withColumn("chunk", F.pmod(F.xxhash64("query_id"), F.lit(chunks)).cast("int")))
    sent = candidates.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    answer = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def compare(asking: pa.Table, block: pa.Table) -> pa.Table:
        if not asking.num_rows or not block.num_rows:
            return answer.empty_table()
        search, x = Search(as_matrix(asking["x"]), turn, keep, np.asarray(asking["least"])), as_matrix(block["x"])
        order = np.argsort(-np.linalg.norm(x.astype(float), axis=1), kind="stable")
        search.look_at(np.asarray(block["vec_id"])[order], x[order])
        query, score, vec_id = search.found
        return pa.table({"query_id": asking["query_id"].take(pa.array(query)), "vec_id": vec_id, "score": score}, schema=answer)

    keys = ["band", "block", "chunk"]
    found = (asked.groupBy(*keys).cogroup(sent.groupBy(*keys))
             .applyInArrow(compare, "query_id bigint, vec_id bigint, score bigint").where("query_id != vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def closest_embeddings(spark: SparkSession, data_dir: str, every: int = 50, k: int = K) -> DataFrame:
    """For each embedding whose id is divisible by `every`, the k others with the largest inner product.

    Components are scaled by 256 and rounded down first. Vectors that are null or hold a null or non-finite
    component take no part.
    """
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), 256)
    return largest_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
