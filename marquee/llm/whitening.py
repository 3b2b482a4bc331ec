"""Whitening of embeddings: directions of equal spread without correlation.

Equal vectors are grouped first, so each distinct vector is measured and whitened once, weighted by its number
of rows. Only sums whose size depends on the number of dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.vectors import added_up, as_lists, as_matrix, whole_vectors
from marquee.session import checkpointed
from marquee.tables import read_table

COMPONENTS = 32
#: Directions with less than this share of the largest spread count as constant.
LEAST_SPREAD = 1e-12


@dataclass(frozen=True)
class Whitening:
    """`sums` per dimension over `n` fitted vectors, and unit `directions` (columns) by falling `spread`."""

    n: int
    sums: np.ndarray
    spread: np.ndarray
    total_spread: float
    directions: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, in whole numbers."""
        if len(x) and self.n * max(float(np.abs(x).max()), 1.0) >= 2 ** 62:
            raise OverflowError("n times the largest component must stay below 2**62")
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n) @ self.directions / np.sqrt(self.spread)


def covariance(distinct: DataFrame, column: str, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of the vectors in `column` around `mean`, each counted `weight` times."""
    def product(batch: pa.RecordBatch) -> np.ndarray:
        offset = as_matrix(batch[column]) - mean
        return (offset * np.asarray(batch["weight"])[:, None]).T @ offset

    return added_up(distinct.select(column, "weight"), product).reshape(len(mean), len(mean)) / n


def distinct_vectors(vectors: DataFrame, weighted: bool = True) -> DataFrame:
    """(x, weight): every distinct vector with its number of rows, or with 1 where copies should not count."""
    return vectors.groupBy("x").agg((F.count("*") if weighted else F.max(F.lit(1))).cast("bigint").alias("weight"))


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on weighted distinct vectors; None without any. Constant directions get no component."""
    sums = added_up(distinct, lambda batch: np.append(
        np.asarray(batch["weight"]) @ as_matrix(batch["x"]), np.asarray(batch["weight"]).sum()), "bigint")
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]

    def product(batch: pa.RecordBatch) -> np.ndarray:
        offset = (n * as_matrix(batch["x"]) - sums) / n
        return (offset * np.asarray(batch["weight"])[:, None]).T @ offset

    matrix = added_up(distinct, product).reshape(len(sums), len(sums)) / n
    spread, directions = np.linalg.eigh(matrix)
    spread, directions = spread[::-1], directions[:, ::-1]
    kept = int((spread[:components] > LEAST_SPREAD * spread[0]).sum()) if len(spread) and spread[0] > 0 else 0
    return Whitening(n, sums, spread[:kept], float(np.trace(matrix)), directions[:, :kept])


def whiten(distinct: DataFrame, model: Whitening) -> DataFrame:
    """`distinct` with `deviation` (sum of squares of n * x - sums, exact) and the list `whitened`."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch["x"])
                offset = model.centred(x)
                if (offset.astype(float) ** 2).sum(axis=1).max() >= 2 ** 63:
                    raise OverflowError("the deviation does not fit in 64 bits")
                yield pa.RecordBatch.from_arrays(
                    [batch["x"], batch["weight"], pa.array((offset ** 2).sum(axis=1)), as_lists(model.apply(x))],
                    ["x", "weight", "deviation", "whitened"])

    return distinct.select("x", "weight").mapInArrow(apply, "x array<bigint>, weight bigint, deviation bigint, whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened fit vectors is from the identity: the largest absolute entry."""
    size = len(model.spread)
    mean = added_up(whitened, lambda batch: np.asarray(batch["weight"]) @ as_matrix(batch["whitened"])) / model.n
    return float(np.abs(covariance(whitened, "whitened", model.n, mean) - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = COMPONENTS) -> DataFrame:
    """One row per embedding and component: its whitened value, with the fit's figures.

    Vectors that are null or hold a null or non-finite component are left out. Repeated rows count and are
    returned each. Without vectors, or if all are equal, there are no rows.
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), 64, 1_000_000)
    distinct = checkpointed(distinct_vectors(vectors))
    model = fit_whitening(distinct, components)
    if model is None or not len(model.spread):
        return spark.createDataFrame([], schema)
    whitened = whiten(distinct, model)
    error = identity_error(whitened, model)
    explained = F.array(*[F.lit(float(e)) for e in model.spread / model.total_spread])
    return (vectors.join(whitened, "x")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
