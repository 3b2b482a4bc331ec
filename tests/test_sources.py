"""File readers and writers round-trip awkward rows exactly."""

from __future__ import annotations

import os

from oracle_compare import compare
from pyspark.sql import types as T

from marquee.sources import files

# Made-up place names: commas, doubled quotes, padding spaces, accents and case twins.
PLACES = [
    ("Plain", 1.5, -2.25, 100),
    ('Quote "Town"', 0.0, 0.0, None),
    ("Comma, City", 10.125, 20.5, 300000),
    ("  Padded  ", -1.0, 1.0, 5),
    ("Ñandú Øre", 45.0, 7.0, 12),
    ("plain", 3.0, 4.0, 0),
]


def test_typed_csv_round_trip_keeps_text_byte_for_byte(spark, scratch):
    df = spark.createDataFrame(PLACES, files.PLACE_SCHEMA)
    path = os.path.join(scratch, "places")
    files.write_csv(df, path)
    back = files.read_csv_typed(spark, path, files.PLACE_SCHEMA)
    assert back.schema == files.PLACE_SCHEMA
    assert compare(back.collect(), df.collect()) is None


def test_inferred_csv_types(spark, scratch):
    rows = [(1, 10, 4.5, 1700000000), (2, 11, None, 1700000001), (2, 11, 0.5, 1700000001)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float, rated_at bigint")
    path = os.path.join(scratch, "ratings")
    files.write_csv(df, path)
    back = files.read_csv_inferred(spark, path)
    assert [f.dataType for f in back.schema.fields] == [T.IntegerType(), T.IntegerType(),
                                                        T.DoubleType(), T.IntegerType()]
    assert compare(back.collect(), df.collect()) is None


def test_text_csv_keeps_leading_zeros(spark, scratch):
    df = spark.createDataFrame([(1, "0114709", 862), (2, "12345678", None)],
                               "movie_id bigint, imdb_id string, tmdb_id bigint")
    path = os.path.join(scratch, "links")
    files.write_csv(df, path)
    back = files.read_csv_strings(spark, path).collect()
    assert sorted(tuple(r) for r in back) == [("1", "0114709", "862"), ("2", "12345678", None)]


def test_json_nulls_and_typed_metadata(spark, scratch):
    df = spark.createDataFrame([("A", "B", 3), ("C", None, None)],
                               "dest_country_name string, origin_country_name string, count bigint")
    path = os.path.join(scratch, "flights")
    files.write_json_lines(df, path)
    inferred = files.read_json(spark, path)
    assert dict(inferred.dtypes)["count"] == "bigint"
    typed = files.read_json(spark, path, files.FLIGHT_SCHEMA)
    assert typed.schema["count"].metadata == {"hello": "world"}
    assert compare(typed.collect(), df.collect()) is None


def test_delimited_text_lines(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w") as fh:
        fh.write("1::2::3.5::100\n1::x\n\n7::9::4.0::5::extra\n")
    got = [tuple(r) for r in files.read_delimited_ratings(spark, path).collect()]
    assert got == [(1, 2, 3.5, 100), (1, None, None, None), (None, None, None, None), (7, 9, 4.0, 5)]


def test_range_and_inline_rows(spark):
    assert files.range_rows(spark, 10).count() == 10
    df = files.inline_rows(spark, [("Oslo", None, 7)], "city string, note string, stars long")
    assert df.collect()[0]["note"] is None
