"""Table profiling: counts, moments, histograms, shares and the long tail.

Everything is one or two aggregates. Where a result needs an ordering over a
whole table (running totals), the window runs over a small derived table
(one row per distinct volume), never over all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.ranking import rank_within
from marquee.session import checkpointed

FLOAT_TYPES = (T.FloatType, T.DoubleType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _unpivot(row: DataFrame, structs: list[Column]) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows (column_name, statistic, value) for count, mean, stddev, min, max.

    One pass over the table; the sample deviation is null below two values.
    """
    cols = columns or numeric_columns(df)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(c).cast("double").alias(c + "__count"),
                 F.avg(x).alias(c + "__mean"),
                 F.stddev_samp(x).alias(c + "__stddev"),
                 F.min(x).alias(c + "__min"),
                 F.max(x).alias(c + "__max")]
    row = df.agg(*aggs)
    return _unpivot(row, [
        F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("statistic"),
                 F.col(c + "__" + s).alias("value"))
        for c in cols for s in ("count", "mean", "stddev", "min", "max")])


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """Rows (table_name, column_name, n_rows, n_null, n_nan) in one pass.

    NaN is only looked for in float and double columns; other types count 0.
    """
    aggs = [F.count("*").alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f.name + "__null"))
        if isinstance(f.dataType, FLOAT_TYPES):
            aggs.append(F.count_if(F.isnan(f.name)).alias(f.name + "__nan"))
    row = df.agg(*aggs)
    structs = []
    for f in df.schema.fields:
        nan = (F.col(f.name + "__nan") if isinstance(f.dataType, FLOAT_TYPES)
               else F.lit(0).cast("bigint"))
        structs.append(F.struct(F.lit(table_name).alias("table_name"),
                                F.lit(f.name).alias("column_name"),
                                F.col("__rows").alias("n_rows"),
                                F.col(f.name + "__null").alias("n_null"),
                                nan.alias("n_nan")))
    return _unpivot(row, structs)


def activity_counts(ratings: DataFrame) -> DataFrame:
    """Rows (subject, c): rows per user ('user') and per movie ('movie')."""
    users = ratings.groupBy("user_id").agg(F.count("*").alias("c")).select(
        F.lit("user").alias("subject"), "c")
    movies = ratings.groupBy("movie_id").agg(F.count("*").alias("c")).select(
        F.lit("movie").alias("subject"), "c")
    return users.unionByName(movies)


def equal_width_histogram(values: DataFrame, bins: int = 100, group: str = "subject",
                          value: str = "c") -> DataFrame:
    """Equal-width histogram of `value` per group, the maximum in the last bin.

    The per-group min and max are a one-row-per-group table, broadcast to the
    values: its size is bounded by the number of groups, not by the data.
    """
    bounds = values.groupBy(group).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    width = (F.col("hi") - F.col("lo")).cast("double") / F.lit(float(bins))
    bounds = bounds.withColumn("w", width)
    raw_bin = F.floor((F.col(value) - F.col("lo")).cast("double") / F.col("w")) + 1
    bin_col = F.when(F.col("w") == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    binned = values.join(F.broadcast(bounds), group).withColumn("bin", bin_col)
    counted = binned.groupBy(group, "bin", "lo", "w").agg(F.count("*").alias("n_members"))
    low = F.col("lo").cast("double") + (F.col("bin") - 1).cast("double") * F.col("w")
    return counted.select(group, "bin", low.alias("bin_low"), (low + F.col("w")).alias("bin_high"),
                          "n_members")


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each non-null value of a column."""
    present = df.where(F.col(column).isNotNull())
    counts = present.groupBy(column).agg(F.count("*").alias("n"))
    total = present.agg(F.count("*").alias("total"))
    return counts.select(column, "n", (F.col("n") / total.select("total").scalar()).alias("share"))


def volume_groups(volumes: DataFrame, volume: str = "volume") -> DataFrame:
    """Per distinct volume: movies with it, and totals over all larger volumes.

    This table has one row per distinct volume value, far fewer than movies,
    so an unpartitioned running-sum window over it is cheap.
    """
    groups = volumes.groupBy(volume).agg(F.count("*").alias("m"))
    before = Window.orderBy(F.col(volume).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (groups
            .withColumn("movies_before", F.coalesce(F.sum("m").over(before), F.lit(0)))
            .withColumn("volume_before",
                        F.coalesce(F.sum(F.col("m") * F.col(volume)).over(before), F.lit(0))))


def cumulative_volume(ratings: DataFrame, item: str = "movie_id") -> DataFrame:
    """Items by falling volume (ties by id) with running total and share.

    Two-level plan: a running sum over the small distinct-volume table gives
    each volume's starting offset; each item's place within its volume (by
    id) comes from a ranking that splits a volume shared by very many items
    over several tasks. No window ever sees the whole item table at once.
    The distinct-volume table is small (n distinct volumes need at least
    n(n+1)/2 rows, so it holds at most sqrt(2 * rows) entries); adaptive
    execution broadcasts it when its measured size allows. The grand total is
    read off that table too; the per-item volumes are materialised once, so
    the ratings are scanned and aggregated only once.
    """
    volumes = checkpointed(ratings.groupBy(item).agg(F.count("*").alias("volume")))
    groups = volume_groups(volumes)
    total = groups.agg(F.sum(F.col("m") * F.col("volume")).alias("total"))
    placed = rank_within(volumes.withColumn("_neg_id", -F.col(item).cast("double")),
                         ["volume"], "_neg_id", item, rank_col="j")
    placed = placed.join(groups, "volume")
    running = F.col("volume_before") + F.col("volume") * F.col("j")
    return placed.select(
        F.col(item), F.col("volume"),
        (F.col("movies_before") + F.col("j")).alias("position"),
        running.alias("running_volume"),
        (running / total.select("total").scalar()).alias("running_share"))


def long_tail(ratings: DataFrame, share: float = 0.5, item: str = "movie_id") -> DataFrame:
    """Head and tail sizes, the head being items with running share <= `share`.

    Computed from the distinct-volume table alone: within a volume group the
    running total grows by the volume per item, so the number of head items
    of the group follows by division.
    """
    volumes = ratings.groupBy(item).agg(F.count("*").alias("volume"))
    return long_tail_from_volumes(volumes, share)


def long_tail_from_volumes(volumes: DataFrame, share: float = 0.5) -> DataFrame:
    groups = volume_groups(volumes)
    total = groups.agg(F.sum(F.col("m") * F.col("volume")).alias("total")).select("total").scalar()
    limit = F.lit(share) * total - F.col("volume_before")
    n_head = F.greatest(F.lit(0), F.least(F.col("m"), F.floor(limit / F.col("volume")))).cast("bigint")
    parts = groups.select(n_head.alias("h"), "m", "volume").agg(
        F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("head_movies"),
        F.coalesce(F.sum(F.col("h") * F.col("volume")), F.lit(0)).cast("bigint").alias("head_ratings"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("all_movies"),
        F.coalesce(F.sum(F.col("m") * F.col("volume")), F.lit(0)).cast("bigint").alias("all_ratings"))
    return _unpivot(parts, [
        F.struct(F.lit("head").alias("part"), F.col("head_movies").alias("n_movies"),
                 F.col("head_ratings").alias("n_ratings")),
        F.struct(F.lit("tail").alias("part"),
                 (F.col("all_movies") - F.col("head_movies")).alias("n_movies"),
                 (F.col("all_ratings") - F.col("head_ratings")).alias("n_ratings"))])


def count_quantiles(counts: DataFrame, probabilities=(0.25, 0.5, 0.75, 0.9, 0.99),
                    accuracy: int = 10000, group: str = "subject", value: str = "c") -> DataFrame:
    """Approximate quantiles of `value` per group, relative rank error 1/accuracy.

    `percentile_approx` keeps a bounded sketch per group and merges sketches
    map-side, so no group is ever gathered whole.
    """
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    q = counts.groupBy(group).agg(F.percentile_approx(value, ps, accuracy).alias("q"))
    return q.select(group, F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias("value")))) \
        .select(group, "p", F.col("value").cast("bigint").alias("value"))


def group_means(df: DataFrame, keys: list[str], columns: list[str] | None = None,
                prefix: str = "avg_") -> DataFrame:
    """Mean of every numeric column (or the given ones) per group."""
    cols = columns or [c for c in numeric_columns(df) if c not in keys]
    return df.groupBy(*keys).agg(*[F.avg(c).alias(prefix + c) for c in cols])
