"""Route-count jobs: projections, filters, groups, top-k and union."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import relational
from marquee.tables import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def flight_column_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination, origin and count renamed, with the destination twice."""
    return relational.project_routes(_flights(spark, data_dir))


FLIGHT_COLUMN_PROJECTION_SQL = """
SELECT dest_country_name AS dest, origin_country_name AS origin, "count" AS n_flights,
       dest_country_name AS dest_copy FROM flights
"""


def flight_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route with a constant, a same-country flag and an arithmetic check."""
    return relational.derive_route_columns(_flights(spark, data_dir))


FLIGHT_DERIVED_COLUMNS_SQL = """
SELECT dest_country_name, origin_country_name, "count", 1 AS one,
       dest_country_name = origin_country_name AS within_country,
       ((("count" + 5) * 200) - 6) < "count" AS "check"
FROM flights
"""


def flight_counts_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows per destination name."""
    return relational.rows_per_destination(_flights(spark, data_dir))


FLIGHT_COUNTS_BY_DESTINATION_SQL = """
SELECT dest_country_name, COUNT(*) AS n_rows FROM flights GROUP BY dest_country_name
"""


def flight_totals_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total flights and rows per (destination, origin)."""
    return relational.route_totals(_flights(spark, data_dir))


FLIGHT_TOTALS_BY_ROUTE_SQL = """
SELECT dest_country_name, origin_country_name, SUM("count") AS total, COUNT(*) AS n_rows
FROM flights GROUP BY dest_country_name, origin_country_name
"""


def flights_sorted_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First n routes by count descending, then names."""
    return relational.sorted_head(_flights(spark, data_dir), n)


FLIGHTS_SORTED_HEAD_SQL = """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY "count" DESC NULLS LAST, dest_country_name,
                                 origin_country_name NULLS LAST) AS INT) AS rank,
         dest_country_name, origin_country_name, "count" FROM flights) WHERE rank <= 10
"""


def flight_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes appended to themselves by position, duplicates kept."""
    flights = _flights(spark, data_dir)
    return relational.union_all(flights, flights)


FLIGHT_UNION_ALL_SQL = "SELECT * FROM flights UNION ALL SELECT * FROM flights"
