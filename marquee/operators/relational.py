"""Relational basics over route-count tables: projection, filters, groups, top-k, union.

These are thin compositions of DataFrame calls. Grouping keys are compared
as exact text, so case and trailing spaces make separate groups and null is
a group of its own, as SQL GROUP BY does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FLIGHT_COLUMNS = ("dest_country_name", "origin_country_name", "count")


def project_routes(flights: DataFrame) -> DataFrame:
    """Rename by SQL expression and by column object, selecting a column twice."""
    renamed = flights.selectExpr("dest_country_name AS dest", "origin_country_name AS origin",
                                 "`count` AS n_flights", "dest_country_name")
    return renamed.withColumnRenamed("dest_country_name", "dest_copy")


def derive_route_columns(flights: DataFrame) -> DataFrame:
    """Add a constant, a same-country flag and an arithmetic comparison."""
    n = F.col("count")
    return flights.withColumns({
        "one": F.lit(1),
        "within_country": F.col("dest_country_name") == F.col("origin_country_name"),
        "check": (((n + 5) * 200) - 6) < n,
    })


def top_origin(flights: DataFrame) -> DataFrame:
    """One row: the origin with the largest summed count, ties by name."""
    totals = (flights.where(F.col("origin_country_name").isNotNull())
              .groupBy("origin_country_name").agg(F.sum("count").alias("total")))
    return (totals.orderBy(F.col("total").desc_nulls_last(), F.col("origin_country_name").asc())
            .limit(1).select(F.col("origin_country_name").alias("home")))


def single_flight_routes(flights: DataFrame, home: str | None = None) -> DataFrame:
    """Rows with count 1 whose origin differs from the home country.

    Without an explicit `home`, it is the busiest origin, attached as a
    one-row scalar subquery.
    """
    home_col = F.lit(home) if home is not None else top_origin(flights).select("home").scalar()
    return flights.where((F.col("count") == 1) & (F.col("origin_country_name") != home_col))


def append_rows(spark: SparkSession, table: DataFrame, rows: list[tuple]) -> DataFrame:
    """The table followed by literal rows of the same shape, matched by position."""
    literal = spark.createDataFrame(rows, table.schema)
    return union_all(table, literal)


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Append by position, keeping duplicates; the second side is cast to the first's types."""
    aligned = second.select(*[F.col(s).cast(f.dataType).alias(f.name)
                              for s, f in zip(second.columns, first.schema.fields)])
    return first.union(aligned)


def rows_per_destination(flights: DataFrame) -> DataFrame:
    return flights.groupBy("dest_country_name").agg(F.count("*").alias("n_rows"))


def route_totals(flights: DataFrame) -> DataFrame:
    return flights.groupBy("dest_country_name", "origin_country_name").agg(
        F.sum("count").alias("total"), F.count("*").alias("n_rows"))


def sorted_head(flights: DataFrame, n: int = 10) -> DataFrame:
    """First n rows by count desc (nulls last), destination, origin (nulls last)."""
    order = [F.col("count").desc_nulls_last(), F.col("dest_country_name").asc(),
             F.col("origin_country_name").asc_nulls_last()]
    head = flights.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       *FLIGHT_COLUMNS)


def top_destinations(flights: DataFrame, k: int = 5) -> DataFrame:
    """DataFrame form: destinations with the largest flight totals."""
    order = [F.col("destination_total").desc_nulls_last(), F.col("dest_country_name").asc()]
    totals = flights.groupBy("dest_country_name").agg(F.sum("count").alias("destination_total"))
    return (totals.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "dest_country_name", "destination_total"))


def top_destinations_sql(spark: SparkSession, view: str, k: int = 5) -> DataFrame:
    """SQL form over a named view; plans to the same partial/final aggregate and top-k."""
    return spark.sql(f"""
        SELECT CAST(ROW_NUMBER() OVER (ORDER BY destination_total DESC NULLS LAST,
                                       dest_country_name) AS INT) AS rank,
               dest_country_name, destination_total
        FROM (SELECT dest_country_name, SUM(`count`) AS destination_total
              FROM {view} GROUP BY dest_country_name
              ORDER BY destination_total DESC NULLS LAST, dest_country_name LIMIT {int(k)})
    """)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two results hold the same multiset of rows."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def checked_top_destinations(spark: SparkSession, flights: DataFrame, view: str,
                             k: int = 5) -> DataFrame:
    """Top destinations by SQL and by DataFrame calls; fails if the forms disagree."""
    flights.createOrReplaceTempView(view)
    by_sql = top_destinations_sql(spark, view, k)
    by_frame = top_destinations(flights, k)
    if not same_rows(by_sql, by_frame):
        raise AssertionError("SQL and DataFrame forms of the top destinations differ")
    return by_frame
