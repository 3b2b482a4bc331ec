"""Partitions that hold no more rows when a table grows.

Adaptive execution sizes partitions by their compressed bytes. Narrow rows compress so well that a partition of the
advised size can need many times as much memory once its rows are sorted or counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task takes on average.
ROWS = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str, most: int = ROWS) -> DataFrame:
    """`df` dealt by `keys` over one partition for every `most` of `rows`, and at least one for each core."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // most))
    return df.repartition(parts, *keys)
