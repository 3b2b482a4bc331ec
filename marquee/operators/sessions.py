"""Sessions: runs of events of one user without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.spreading import spread


def user_sessions(events: DataFrame, max_gap: int = 86400, user_col: str = "user_id", time_col: str = "rated_at") -> DataFrame:
    """One row per session: a pause of more than `max_gap` seconds starts the next one.

    Events that fall into the same stretch of `max_gap` seconds always share a
    session. They are therefore counted together before the shuffle, and a
    user's window holds one row per stretch, however many events there are.
    The number of windows' tasks follows the number of events, so that none
    sorts more rows when the table grows.
    """
    width = F.lit(max(max_gap, 1)).cast("long")
    stretches = (events.groupBy(user_col, (F.col(time_col) - F.pmod(F.col(time_col), width)).alias("stretch"))
                 .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"), F.count("*").alias("n")))
    # Many stretches hold one event. Their length of 0 takes hardly any room in the shuffle, unlike a second time.
    lengths = stretches.select(user_col, "first", (F.col("last") - F.col("first")).alias("length"), "n")
    lengths = spread(lengths, events.count(), user_col).withColumn("last", F.col("first") + F.col("length"))
    in_order = Window.partitionBy(user_col).orderBy("first")
    gap = F.col("first") - F.lag("last").over(in_order)
    placed = (lengths.withColumn("gap", F.when(gap > max_gap, gap))
              .withColumn("session", (F.count("gap").over(in_order) + 1).cast("int")))
    sessions = placed.groupBy(user_col, "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("n").alias("n_ratings"), F.max("gap").alias("gap_before"))
    mean_gap = F.when(F.col("n_ratings") > 1, (F.col("ended_at") - F.col("started_at")) / (F.col("n_ratings") - 1))
    return sessions.withColumn("mean_gap", mean_gap)
