"""Transport-graph jobs: typed two-way graph, population filter and searches.

Searches start by default from the best-connected place (most distinct
neighbours, ties by name) or from the most populous one, chosen inside Spark,
so the jobs need no input beyond the two tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import graph
from marquee.tables import read_table


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "transport_nodes"),
            read_table(spark, data_dir, "transport_edges"))


def transport_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored edge plus its reverse, cost as a number."""
    _, edges = _graph(spark, data_dir)
    return graph.two_way_edges(edges)


TRANSPORT_GRAPH_BUILD_SQL = """
WITH e AS (SELECT src, dst, relationship,
                  TRY_CAST(regexp_replace(cost, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS cost
           FROM transport_edges)
SELECT src, dst, relationship, cost FROM e UNION ALL SELECT dst, src, relationship, cost FROM e
"""


def transport_places_by_population(spark: SparkSession, data_dir: str, low: int = 100000,
                                   high: int = 300000) -> DataFrame:
    """Places with low < population < high, smallest first."""
    nodes, _ = _graph(spark, data_dir)
    return graph.vertices_between(nodes, "population", low, high)


TRANSPORT_PLACES_BY_POPULATION_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY population, id) AS INT) AS rank, id, latitude, longitude, population
FROM transport_nodes WHERE population > 100000 AND population < 300000
"""


def transport_hop_distances(spark: SparkSession, data_dir: str,
                            from_id: str | None = None) -> DataFrame:
    """Fewest hops from one place to every place it reaches."""
    nodes, edges = _graph(spark, data_dir)
    return graph.hop_distances(nodes, edges, from_id)


def transport_route_search(spark: SparkSession, data_dir: str, from_id: str | None = None,
                           low: int = 100000, high: int = 3000000,
                           max_hops: int = 10) -> DataFrame:
    """All fewest-hop routes from a place to any place with low < population < high."""
    nodes, edges = _graph(spark, data_dir)

    def start(near: graph.Neighbours) -> Column:
        return F.lit(from_id) if from_id is not None else graph.most_connected(near)

    return _routes_from(nodes, edges, start, low, high, max_hops)


def _routes_from(nodes: DataFrame, edges: DataFrame, start: Callable[[graph.Neighbours], Column],
                 low: int, high: int, max_hops: int) -> DataFrame:
    def source(near: graph.Neighbours) -> Column:
        return F.col("id") == start(near)

    def target(near: graph.Neighbours) -> Column:
        return ((F.col("population") > low) & (F.col("population") < high)
                & F.coalesce(F.col("id") != start(near), F.lit(True)))

    return graph.shortest_paths(nodes, edges, source, target, max_hops)


def transport_route_places(spark: SparkSession, data_dir: str, from_id: str | None = None,
                           low: int = 100000, high: int = 3000000, max_hops: int = 10) -> DataFrame:
    """The fewest-hop routes from a place, by default the most populous, place by place."""
    nodes, edges = _graph(spark, data_dir)
    start = F.lit(from_id) if from_id is not None else graph.largest(nodes, "population")
    routes = _routes_from(nodes, edges, lambda _: start, low, high, max_hops)
    return graph.path_vertices(routes, nodes).select(
        "path", F.col("step").alias("position"), "id", "latitude", "longitude", "population")


def transport_cheapest_routes(spark: SparkSession, data_dir: str, from_id: str | None = None) -> DataFrame:
    """The cheapest route from a place, by default the most populous, to every place it reaches."""
    nodes, edges = _graph(spark, data_dir)
    start = F.lit(from_id) if from_id is not None else graph.largest(nodes, "population")
    return graph.cheapest_paths(nodes, edges, start)
