"""Items liked by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.spreading import spread
from marquee.session import checkpointed

#: Liked items of one user that are paired in one go; longer lists are cut into blocks of about this size.
BLOCK = 1000


def liked_together(likes: DataFrame, least_common: int = 2, block: int = BLOCK) -> DataFrame:
    """(movie_id, other_id, n_common, similarity) for items that at least `least_common` users both like.

    `likes` has distinct rows (user_id, movie_id). Similarity is the share of users who like both among those who
    like either; each pair comes in both directions. Items with a single like are left out before pairing. The list
    of a very active user is cut into blocks, and each pair of blocks is a group of its own, so no task receives all
    pairs of one user. The number of tasks follows the number of pairs.
    """
    likes = likes.where(F.col("movie_id").isNotNull())
    # With one like, an item's least user is the one who likes it. That gives the whole row to drop, and distinct
    # rows are dealt out by the whole row already, so the likes need no shuffle by item.
    lone = (likes.groupBy("movie_id").agg(F.count("*").alias("n"), F.min("user_id").alias("user_id"))
            .where((F.col("n") == 1) & (F.col("n") < least_common)).select("user_id", "movie_id"))
    usable = checkpointed(likes.join(lone, ["user_id", "movie_id"], "left_anti")
                          .withColumn("n", F.count("*").over(Window.partitionBy("user_id"))))
    counts = usable.groupBy("movie_id").agg(F.count("*").alias("n_likes")).where(F.col("n_likes") >= least_common)
    n_pairs = (usable.agg(F.sum(F.col("n") - 1)).first()[0] or 0) // 2
    own = F.pmod(F.hash("movie_id"), F.col("blocks"))
    placed = (usable.where("n > 1").withColumn("blocks", F.ceil(F.col("n") / block).cast("int")).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("user_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "movie_id"))
    placed = spread(placed, n_pairs, "user_id", "low", "high")
    partner = placed.select("user_id", "low", "high", F.col("own").alias("partner_own"), F.col("movie_id").alias("other_id"))
    pairs = (placed.join(partner, ["user_id", "low", "high"])
             .where((F.col("movie_id") < F.col("other_id")) & ((F.col("low") == F.col("high")) | (F.col("own") != F.col("partner_own"))))
             .groupBy("movie_id", "other_id").agg(F.count("*").alias("n_common")).where(F.col("n_common") >= least_common))
    either = F.col("n_likes") + F.col("other_likes") - F.col("n_common")
    scored = (pairs.join(counts, "movie_id")
              .join(counts.select(F.col("movie_id").alias("other_id"), F.col("n_likes").alias("other_likes")), "other_id")
              .select("movie_id", "other_id", "n_common", (F.col("n_common") / either).alias("similarity")))
    ways = F.explode(F.array(F.struct("movie_id", "other_id"), F.struct(F.col("other_id").alias("movie_id"), F.col("movie_id").alias("other_id"))))
    return scored.select(ways.alias("way"), "n_common", "similarity").select("way.*", "n_common", "similarity")


def best_partners(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Each item's k most similar ones with their rank; ties by common users, then by id."""
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("n_common"), "other_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
