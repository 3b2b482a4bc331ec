"""Exact ranking within groups whose cost does not depend on the size of one group.

A window partitioned by group sends each group to one task. Here rows are range-partitioned by group and
order instead, so a large group spreads over many tasks. Rows are numbered where they lie, and each run of
a group within a partition adds the rows that its group has in earlier partitions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpointed


def number_within(df: DataFrame, groups: list[str], order: list[Column], number_col: str = "rank") -> DataFrame:
    """Add `number_col` = 1..n per group in the given order, gapless.

    With no group columns the whole table is one group. Null is a group of its own. Rows that are equal
    in `order` are numbered in any order. The range-partitioned rows are written once to the checkpoint
    folder, so that counting and numbering see the same partitions.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups]
    placed = checkpointed(df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
                          .withColumn("_at", F.monotonically_increasing_id())
                          .withColumn("_part", F.shiftright("_at", 33)))
    runs = placed.groupBy("_part", *keys).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    if groups:
        earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    else:
        # One row per partition of a single group: few enough to add up here.
        found = sorted(map(tuple, runs.collect()))
        before = accumulate((rows for *_, rows in found), initial=0)
        runs = df.sparkSession.createDataFrame([(*run, n) for run, n in zip(found, before)],
                                               "_part long, _first long, _rows long, _before long")
    runs = runs.select(F.col("_part").alias("_run_part"), "_first", "_before",
                       *[F.col(g).alias(f"_run_{i}") for i, g in enumerate(groups)])
    same = F.col("_part") == F.col("_run_part")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_run_{i}"))
    return placed.join(runs, same).select(
        *df.columns, (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias(number_col))


def rank_within(df: DataFrame, groups: list[str], score_col: str, tie_col: str,
                rank_col: str = "rank") -> DataFrame:
    """Add `rank_col` = 1..n per group by `score_col` descending (nulls last), ties by `tie_col` ascending."""
    return number_within(df, groups, [F.col(score_col).desc_nulls_last(), F.col(tie_col).asc()], rank_col)
