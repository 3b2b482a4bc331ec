"""Property-graph search over vertex and edge DataFrames.

Searches run one join per hop: the places reached last join the adjacency
table, which is kept hash-partitioned, so only the frontier moves. The edges of
a very well-connected place are cut into pieces that lie in different
partitions. Each new frontier is checkpointed to the shared checkpoint folder,
so lineage (and recomputation after a lost executor) stays one hop deep. Whole
paths are never carried forward: they are rebuilt afterwards from the layers of
a breadth-first search, or from the last stop before each place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import decimal_number
from marquee.operators.ranking import rank_within
from marquee.session import checkpointed

#: Edges of one place that stay together; places with more have them spread over several partitions.
PIECE_EDGES = 100_000


def two_way_edges(edges: DataFrame) -> DataFrame:
    """Every stored edge and its reverse, with `cost` parsed as a number.

    Repeated edges, self-loops and edges to unknown vertices are kept.
    """
    typed = edges.select("src", "dst", "relationship", decimal_number("cost").alias("cost"))
    reverse = typed.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                           "relationship", "cost")
    return typed.unionByName(reverse)


def adjacency(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs of two-way edges whose ends are both vertices.

    `edge_cost` is the smallest cost of the pair's edges that is a finite number of
    0 or more, else null.
    """
    ids = vertices.select(F.col("id"))
    usable = (F.col("cost") >= 0) & (F.col("cost") < F.lit(float("inf")))
    pairs = two_way_edges(edges).where(F.col("src") != F.col("dst"))
    return (pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .groupBy("src", "dst").agg(F.min(F.when(usable, F.col("cost"))).alias("edge_cost")))


@dataclass(frozen=True)
class Neighbours:
    """The adjacency table as searches use it: `edges` (src, piece, dst, edge_cost) and `hubs` (hub, pieces)."""

    edges: DataFrame
    hubs: DataFrame

    def of(self, rows: DataFrame, place: str) -> DataFrame:
        """`rows` with `dst` and `edge_cost` of every edge that leaves the place in column `place`."""
        pieces = F.sequence(F.lit(0), F.coalesce(F.col("pieces"), F.lit(1)) - 1)
        asked = (rows.join(self.hubs, F.col(place) == F.col("hub"), "left")
                 .select(*rows.columns, F.explode(pieces).alias("_piece")))
        return (asked.join(self.edges, (F.col(place) == F.col("src")) & (F.col("_piece") == F.col("piece")))
                .select(*rows.columns, "dst", "edge_cost"))

    def release(self) -> None:
        self.edges.unpersist()


def kept_neighbours(vertices: DataFrame, edges: DataFrame, piece_edges: int = PIECE_EDGES) -> Neighbours:
    """The adjacency table hash-partitioned by source and kept for a search.

    A kept table retains its partitioning, so every round's join shuffles only
    the frontier and reads the edges where they lie; a lost block is rebuilt
    from the checkpointed pairs. End the search with `release()`.
    """
    parts = int(vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = checkpointed(adjacency(vertices, edges))
    hubs = checkpointed(pairs.groupBy(F.col("src").alias("hub"))
                        .agg(F.ceil(F.count("*") / piece_edges).cast("int").alias("pieces")).where("pieces > 1"))
    piece = F.pmod(F.xxhash64("dst"), F.coalesce("pieces", F.lit(1))).cast("int")
    placed = (pairs.join(hubs, F.col("src") == F.col("hub"), "left")
              .select("src", piece.alias("piece"), "dst", "edge_cost")
              .repartition(parts, "src", "piece").persist(StorageLevel.MEMORY_AND_DISK))
    placed.count()
    return Neighbours(placed, hubs)


def vertices_between(vertices: DataFrame, column: str, low, high) -> DataFrame:
    """Vertices with low < column < high, ranked by that column then id.

    The rank is global, so it uses the sliced ranking rather than a window
    over one partition.
    """
    kept = vertices.where((F.col(column) > F.lit(low)) & (F.col(column) < F.lit(high)))
    ranked = rank_within(kept.withColumn("_neg", -F.col(column).cast("double")), [], "_neg", "id")
    return ranked.select(F.col("rank").cast("int").alias("rank"), *vertices.columns)


def most_connected(near: Neighbours) -> Column:
    """Scalar column: the vertex with the most distinct neighbours, ties by id."""
    degree = near.edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("d"))
    return degree.orderBy(F.col("d").desc(), F.col("id").asc()).limit(1).select("id").scalar()


def largest(vertices: DataFrame, column: str) -> Column:
    """Scalar column: the vertex with the largest value in `column`, ties by id."""
    return (vertices.where(F.col(column).isNotNull()).orderBy(F.col(column).desc(), F.col("id").asc())
            .limit(1).select("id").scalar())


def bfs_layers(sources: DataFrame, near: Neighbours, max_hops: int | None = None,
               stop_at: DataFrame | None = None, compact_every: int = 4) -> DataFrame:
    """Rows (id, hops): fewest hops from any source to every reachable vertex.

    With `stop_at`, the search ends after the first layer that contains one
    of those vertices. With `max_hops`, it ends after that many hops. Every
    new frontier is checkpointed; the visited set is the union of checkpointed
    layers, compacted into one checkpoint every `compact_every` rounds, so a
    round's plan never reaches further back than a few checkpoints.
    """
    def reaches_target(layer: DataFrame) -> bool:
        return stop_at is not None and not layer.join(stop_at, "id", "left_semi").isEmpty()

    parts = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frontier = checkpointed(sources.select("id").distinct())
    visited = frontier.withColumn("hops", F.lit(0))
    if frontier.isEmpty() or reaches_target(frontier):
        return visited
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        frontier = checkpointed(near.of(frontier, "id").select(F.col("dst").alias("id")).distinct()
                                .join(visited.select("id"), "id", "left_anti"))
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier.withColumn("hops", F.lit(hop)))
        if hop % compact_every == 0:
            visited = checkpointed(visited.coalesce(parts))
        if reaches_target(frontier):
            break
    return visited


def hop_distances(vertices: DataFrame, edges: DataFrame, from_id: str | None = None,
                  piece_edges: int = PIECE_EDGES) -> DataFrame:
    """Fewest hops from one start vertex to every vertex it reaches (itself at 0).

    Without `from_id` the search starts at the best-connected vertex.
    """
    near = kept_neighbours(vertices, edges, piece_edges)
    start_value = F.lit(from_id) if from_id is not None else most_connected(near)
    start = vertices.where(F.col("id") == start_value).select("id")
    layers = checkpointed(bfs_layers(start, near))
    near.release()
    return layers.select("id", F.col("hops").cast("int"))


def shortest_paths(vertices: DataFrame, edges: DataFrame, source, target,
                   max_hops: int = 10, piece_edges: int = PIECE_EDGES) -> DataFrame:
    """All fewest-hop vertex sequences from a source vertex to a target vertex.

    `source` and `target` are vertex predicates, or functions that build one
    from the kept neighbours (for a start chosen from the graph itself).
    Returns (source, target, hops, path). A vertex matching both predicates
    yields one zero-hop path and nothing longer; no target within `max_hops`
    yields no rows. Edge attributes are ignored and parallel edges count once.
    """
    near = kept_neighbours(vertices, edges, piece_edges)
    source = source(near) if callable(source) else source
    target = target(near) if callable(target) else target
    sources = vertices.where(source).select("id")
    targets = checkpointed(vertices.where(target).select("id"))
    layers = bfs_layers(sources, near, max_hops=max_hops, stop_at=targets)
    reached = layers.join(targets, "id", "left_semi")
    best = reached.agg(F.min("hops").alias("L"))
    ends = reached.where(F.col("hops") == best.select("L").scalar())
    # Walk back one layer at a time: each partial path grows by a neighbour one hop closer.
    paths = checkpointed(ends.select(F.col("id").alias("head"), F.col("id").alias("target"),
                             F.col("hops").alias("level"), F.array(F.col("id")).alias("path")))
    depth = paths.agg(F.max("level")).first()[0] or 0
    for level in range(depth - 1, -1, -1):
        closer = layers.where(F.col("hops") == level).select(F.col("id").alias("dst"))
        paths = checkpointed(near.of(paths.select("head", "target", "path"), "head").join(closer, "dst")
                             .select(F.col("dst").alias("head"), "target",
                                     F.concat(F.array("dst"), F.col("path")).alias("path")))
    near.release()
    return paths.select(F.col("head").alias("source"), "target",
                        (F.size("path") - 1).cast("int").alias("hops"), "path")


def path_vertices(paths: DataFrame, vertices: DataFrame) -> DataFrame:
    """One row per vertex of each path, in order, with the vertex's attributes.

    Edge columns are dropped; the path is identified by its source, target and
    the whole id sequence.
    """
    steps = paths.select("source", "target", "path", F.posexplode("path").alias("step", "id"))
    return steps.join(vertices, "id", "left").select("source", "target", "path", "step", "id",
                                                      *[c for c in vertices.columns if c != "id"])


def cheapest_paths(vertices: DataFrame, edges: DataFrame, start: Column, piece_edges: int = PIECE_EDGES) -> DataFrame:
    """Rows (id, cost, path): one cheapest route from a start vertex to every vertex it reaches.

    Only edges with a finite cost of 0 or more are used. In each round, the
    vertices that became cheaper offer their neighbours a new cost; the search
    ends when no offer is an improvement.
    """
    near = kept_neighbours(vertices, edges, piece_edges)
    frontier = checkpointed(vertices.where(F.col("id") == start)
                            .select("id", F.lit(0.0).alias("cost"), F.lit(None).cast("string").alias("before")))
    best = frontier
    while not frontier.isEmpty():
        offer = F.struct((F.col("cost") + F.col("edge_cost")).alias("cost"), F.col("id").alias("before"))
        offers = (near.of(frontier.select("id", "cost"), "id").where("edge_cost is not null")
                  .groupBy(F.col("dst").alias("id")).agg(F.min(offer).alias("offer")))
        known = best.select("id", F.col("cost").alias("known"))
        frontier = checkpointed(offers.join(known, "id", "left").where("known is null or offer.cost < known")
                                .select("id", "offer.cost", "offer.before"))
        best = checkpointed(best.join(frontier, "id", "left_anti").unionByName(frontier))
    near.release()
    return best.join(_routes(best.select("id", "before")), "id").select("id", "cost", "path")


def _routes(stops: DataFrame) -> DataFrame:
    """Rows (id, path) from each vertex's last stop `before` it; the start has none.

    Each round joins every unfinished piece of a route with the piece that ends
    where it begins, so the pieces double in length.
    """
    pieces = checkpointed(stops.select("id", "before", F.array("id").alias("path")))
    while not pieces.where("before is not null").isEmpty():
        ahead = pieces.select(F.col("id").alias("before"), F.col("before").alias("further"), F.col("path").alias("head"))
        pieces = checkpointed(
            pieces.where("before is null").unionByName(
                pieces.where("before is not null").join(ahead, "before")
                .select("id", F.col("further").alias("before"), F.concat("head", "path").alias("path"))))
    return pieces.select("id", "path")
