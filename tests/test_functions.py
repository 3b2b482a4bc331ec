"""Column functions and small operators on rows built by the tests, odd rows included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marquee.functions import (
    external_key, hash_bucket, relevance_flag, centered_rating, release_year, utf8_text,
    whole_number,
)
from marquee.operators import  profile


def test_external_key(spark):
    df = spark.createDataFrame([("42",), ("12345678",), (None,), (" 0114709 ",), ("abc",), ("",)],
                               "imdb_id string")
    got = [r[0] for r in df.select(external_key("imdb_id")).collect()]
    assert got == ["tt0000042", "tt12345678", None, "tt0114709", None, None]


def test_release_year(spark):
    df = spark.createDataFrame([("1999-01-01",), ("unknown",), (None,), ("3/4/1999",), ("0",),
                                ("2001",), ("-",)], "d string")
    got = [r[0] for r in df.select(release_year("d")).collect()]
    assert got == [1999, None, None, None, 0, 2001, None]


def test_whole_number_handles_padding_and_junk(spark):
    df = spark.createDataFrame([(" 50 ",), ("90\n",), ('"abc"',), ("1.5",), ("+7",),
                                ("99999999999999999999",)], "v string")
    got = [r[0] for r in df.select(whole_number("v")).collect()]
    assert got == [50, 90, None, None, 7, None]


def test_relevance_and_centring(spark):
    df = spark.createDataFrame([(2.5,), (3.0,), (None,), (10.0,), (0.0,)], "r double")
    got = [(r[0], r[1]) for r in df.select(centered_rating("r"), relevance_flag("r")).collect()]
    assert got == [(0.0, 0.0), (0.5, 1.0), (None, None), (7.5, 1.0), (-2.5, 0.0)]


def test_utf8_text_replaces_invalid_bytes(spark):
    # Made-up bytes: a valid accented word and a truncated two-byte sequence.
    df = spark.createDataFrame([(bytearray("café".encode()),), (bytearray(b"\xc3("),), (None,)],
                               "v binary")
    got = [r[0] for r in df.select(utf8_text("v")).collect()]
    assert got == ["café", "�(", None]


def test_hash_bucket_is_repeatable_and_partition_free(spark):
    df = spark.range(2000).select(F.col("id").alias("u"), (F.col("id") * 7).alias("m"))
    a = {tuple(r) for r in df.select("u", hash_bucket(42, "u", "m").alias("b")).collect()}
    b = {tuple(r) for r in df.repartition(13).select("u", hash_bucket(42, "u", "m").alias("b")).collect()}
    assert a == b
    assert all(0 <= x[1] < 10000 for x in a)


def _tail(spark, volumes):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(volumes)], "movie_id bigint, volume bigint")
    return {r["part"]: (r["n_movies"], r["n_ratings"]) for r in
            profile.long_tail_from_volumes(df).collect()}


def test_long_tail_boundaries(spark):
    assert _tail(spark, [5, 3, 2]) == {"head": (1, 5), "tail": (2, 5)}
    assert _tail(spark, [6, 4]) == {"head": (0, 0), "tail": (2, 10)}


def test_cumulative_volume_against_brute_force(spark):
    # Ties in volume are ordered by id; many equal volumes exercise the two-level plan.
    rows = [(u, m) for m in range(40) for u in range(1 + (m * 7) % 5)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint")
    got = [tuple(r) for r in profile.cumulative_volume(ratings).orderBy("position").collect()]
    vols = {}
    for _, m in rows:
        vols[m] = vols.get(m, 0) + 1
    order = sorted(vols, key=lambda m: (-vols[m], m))
    running, want = 0, []
    for i, m in enumerate(order, 1):
        running += vols[m]
        want.append((m, vols[m], i, running, running / len(rows)))
    assert got == want


def test_missing_values_counts_nan_only_in_floats(spark):
    df = spark.createDataFrame([(1.0, "NaN"), (float("nan"), None), (None, "x")], "d double, s string")
    got = {r["column_name"]: (r["n_null"], r["n_nan"]) for r in profile.missing_values(df, "t").collect()}
    assert got == {"d": (1, 1), "s": (1, 0)}


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([("a", c) for c in (1, 2, 50, 101)] + [("b", 4), ("b", 4)],
                               "subject string, c bigint")
    got = {(r["subject"], r["bin"]): r["n_members"] for r in profile.equal_width_histogram(df).collect()}
    # lo = 1, hi = 101, width 1: values 1, 2, 50 fall in bins 1, 2, 50; the maximum in bin 100.
    assert got == {("a", 1): 1, ("a", 2): 1, ("a", 50): 1, ("a", 100): 1, ("b", 1): 2}


def test_decimal_text_must_be_a_decimal_number(spark):
    from marquee.functions import decimal_number

    texts = ["1.5f", "2d", "0x1p3", "NaN", "", " 2.5 ", "-1", ".5", "3.", "1e2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(decimal_number("t")).collect()] == [None] * 5 + [2.5, -1.0, .5, 3.0, 100.0]
