"""Embedding vectors as whole numbers, and sums over them that are added up where the rows lie."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(table: DataFrame, factor: int, shift: int = 0, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """(vec_id, x) with x = floor(factor * component) + shift, for every vector whose components are all finite.

    Vectors that are null or hold a null, NaN or infinite component are left out. Shorter vectors are filled up
    with components of 0.
    """
    part = F.col(vector_col)
    finite = part.isNotNull() & ~F.exists(part, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = table.where(finite).select(F.col(id_col).alias("vec_id"), part.cast("array<double>").alias("x"))
    size = usable.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("x")))
    return usable.select("vec_id", F.transform(filled, lambda c: F.floor(c * factor) + shift).alias("x"))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a two-dimensional array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a two-dimensional array as a column of lists."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(matrix.ravel()))


def added_up(table: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of `part(batch)`, an array of fixed shape, over all batches of a table; empty for an empty table.

    Every task sends one array, and equal places are added in a shuffle. The array's size must not depend on
    the number of rows. `kind` is `double` or `bigint`.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    found = (table.mapInArrow(sums, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
             .orderBy("place").toArrow())
    return np.asarray(found["value"])
