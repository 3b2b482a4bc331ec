"""Breadth-first search against a plain Python search on the same tables."""

from __future__ import annotations

import collections
import heapq
import os

import duckdb
from pyspark.sql import functions as F

from marquee.operators import graph
from marquee.plans import transport


def _python_graph(data_dir):
    con = duckdb.connect()
    nodes = {r[0]: r[1] for r in con.execute(
        f"SELECT id, population FROM read_parquet('{os.path.join(data_dir, 'transport_nodes.parquet')}')").fetchall()}
    adj = collections.defaultdict(set)
    for s, t in con.execute(
            f"SELECT src, dst FROM read_parquet('{os.path.join(data_dir, 'transport_edges.parquet')}')").fetchall():
        if s in nodes and t in nodes and s != t:
            adj[s].add(t)
            adj[t].add(s)
    return nodes, adj


def _bfs(adj, start):
    dist, queue = {start: 0}, collections.deque([start])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def _all_shortest(adj, start, is_target, max_hops=10):
    dist = _bfs(adj, start)
    reached = [v for v in dist if is_target(v) and dist[v] <= max_hops]
    if not reached:
        return set()
    best = min(dist[v] for v in reached)
    paths = set()

    def back(path):
        head = path[0]
        if dist[head] == 0:
            paths.add(tuple(path))
            return
        for p in adj[head]:
            if dist.get(p) == dist[head] - 1:
                back([p] + path)

    for t in reached:
        if dist[t] == best:
            back([t])
    return paths


def test_hop_distances_match_python(spark, medium_dir):
    nodes, adj = _python_graph(medium_dir)
    start = sorted(nodes, key=lambda v: (-len(adj[v]), v))[0]
    got = {r["id"]: r["hops"] for r in transport.transport_hop_distances(spark, medium_dir).collect()}
    assert got == _bfs(adj, start)


def test_route_search_matches_python(spark, medium_dir):
    nodes, adj = _python_graph(medium_dir)
    start = sorted(nodes, key=lambda v: (-len(adj[v]), v))[0]

    def target(v):
        p = nodes[v]
        return p is not None and 100000 < p < 3000000 and v != start

    got = {tuple(r["path"]) for r in transport.transport_route_search(spark, medium_dir).collect()}
    assert got == _all_shortest(adj, start, target)


def _tiny(spark):
    # Made-up places: a square A-B-D, A-C-D plus an isolated E and an edge to an unknown place.
    nodes = spark.createDataFrame([("A", 1), ("B", 1), ("C", 1), ("D", 500), ("E", 500)],
                                  "id string, population int")
    edges = spark.createDataFrame([("A", "B", "ROAD", "1"), ("B", "D", "ROAD", "x"), ("A", "C", "RAIL", " 2 "),
                                   ("D", "C", "ROAD", "-1"), ("A", "B", "ROAD", "1"), ("A", "Z", "ROAD", "1")],
                                  "src string, dst string, relationship string, cost string")
    return nodes, edges


def test_two_paths_zero_hop_and_unreachable(spark):
    nodes, edges = _tiny(spark)
    paths = graph.shortest_paths(nodes, edges, F.col("id") == "A", F.col("population") > 100)
    assert sorted(tuple(r["path"]) for r in paths.collect()) == [("A", "B", "D"), ("A", "C", "D")]
    zero = graph.shortest_paths(nodes, edges, F.col("id") == "D", F.col("population") > 100).collect()
    assert [(r["source"], r["target"], r["hops"], list(r["path"])) for r in zero] == [("D", "D", 0, ["D"])]
    none = graph.shortest_paths(nodes, edges, F.col("id") == "E", F.col("id") == "A").collect()
    assert none == []
    assert graph.hop_distances(nodes, edges, "nowhere").collect() == []


def test_two_way_edges_keep_everything(spark):
    _, edges = _tiny(spark)
    out = graph.two_way_edges(edges).collect()
    assert len(out) == 2 * edges.count()
    costs = sorted((r["src"], r["dst"], r["cost"]) for r in out if r["src"] == "D")
    assert ("D", "B", None) in costs and ("D", "C", -1.0) in costs


def test_path_vertices_keep_order_and_attributes(spark):
    nodes, edges = _tiny(spark)
    paths = graph.shortest_paths(nodes, edges, F.col("id") == "A", F.col("population") > 100)
    steps = graph.path_vertices(paths, nodes).collect()
    by_path = {}
    for r in steps:
        by_path.setdefault(tuple(r["path"]), []).append((r["step"], r["id"], r["population"]))
    for path, rows in by_path.items():
        assert [i for _, i, _ in sorted(rows)] == list(path)
    assert all(p is not None for rows in by_path.values() for _, _, p in rows)


def test_routes_through_a_hub_whose_edges_are_split(spark):
    # Made-up places: half of all edges meet in the hub; A and Z lie on either side of it.
    names = [f"p{i}" for i in range(60)]
    nodes = spark.createDataFrame([(n, 1) for n in ["hub", "A", "Z", *names]], "id string, population int")
    edges = spark.createDataFrame(
        [("hub", n, "ROAD", "1") for n in ["A", "Z", *names]] + [(a, b, "ROAD", "5") for a, b in zip(names, names[1:])],
        "src string, dst string, relationship string, cost string")
    near = graph.kept_neighbours(nodes, edges, piece_edges=8)
    assert near.edges.where("src = 'hub'").select("piece").distinct().count() == 8
    near.release()
    paths = graph.shortest_paths(nodes, edges, F.col("id") == "A", F.col("id") == "Z", piece_edges=8).collect()
    assert [list(r["path"]) for r in paths] == [["A", "hub", "Z"]]
    hops = {r["id"]: r["hops"] for r in graph.hop_distances(nodes, edges, "A", piece_edges=8).collect()}
    assert hops == {"A": 0, "hub": 1, "Z": 2} | {n: 2 for n in names}


def test_cheapest_routes_match_dijkstra(spark, small_dir):
    con = duckdb.connect()
    table = lambda name: f"read_parquet('{os.path.join(small_dir, name)}.parquet')"
    nodes = dict(con.execute(f"SELECT id, population FROM {table('transport_nodes')}").fetchall())
    edges = collections.defaultdict(dict)
    for s, t, cost in con.execute(f"SELECT src, dst, TRY_CAST(trim(cost) AS DOUBLE) FROM {table('transport_edges')}").fetchall():
        if s in nodes and t in nodes and s != t and cost is not None and 0 <= cost < float("inf"):
            for a, b in ((s, t), (t, s)):
                edges[a][b] = min(cost, edges[a].get(b, cost))
    start = min(nodes, key=lambda v: (-(nodes[v] or 0), v))
    want, queue = {}, [(0.0, start)]
    while queue:
        cost, place = heapq.heappop(queue)
        if place not in want:
            want[place] = cost
            for other, more in edges[place].items():
                heapq.heappush(queue, (cost + more, other))
    rows = transport.transport_cheapest_routes(spark, small_dir).collect()
    assert len(rows) == len(want) > 1
    for r in rows:
        path = r["path"]
        assert path[0] == start and path[-1] == r["id"] and len(set(path)) == len(path)
        assert abs(r["cost"] - want[r["id"]]) < 1e-6
        assert abs(sum(edges[a][b] for a, b in zip(path, path[1:])) - r["cost"]) < 1e-6
    assert transport.transport_cheapest_routes(spark, small_dir, "nowhere").collect() == []


def test_route_places_spell_the_routes(spark, medium_dir):
    routes = collections.defaultdict(dict)
    for r in transport.transport_route_places(spark, medium_dir).collect():
        routes[tuple(r["path"])][r["position"]] = r["id"]
    assert routes
    for path, places in routes.items():
        assert [places[i] for i in range(len(places))] == list(path)
