"""Approximate nearest neighbours with a hierarchical navigable small-world graph for each shard of the vectors."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, stored

SHARD_VECTORS = 4096
LINKS = 16
BREADTH, BUILD_BREADTH = 128, 64
QUERY_BLOCK = 512
PART_BLOCKS = 64  # query blocks that one task searches for in a shard


def _distances(vectors: np.ndarray, nodes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared distances between targets (m, d) and the vectors of nodes (m, k)."""
    gap = vectors[nodes] - targets[:, None, :]
    return np.einsum("mkd,mkd->mk", gap, gap)


class Graph:
    """A small-world graph over the rows of vectors.

    Layer 0 links all nodes, each further layer about a sixteenth of the one
    below. links[layer] is a flat array of neighbours, width for each node,
    with -1 where a node has fewer.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], entry: int):
        self.vectors, self.links, self.entry = vectors, links, entry

    def _search_layer(self, layer: int, targets: np.ndarray, start: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found from start (m, s) and their squared distances, nearest first, for all targets at once.

        Each round opens every target's nearest unopened candidates, until
        none is left among the breadth nearest that it knows.
        """
        m, n = len(targets), len(self.vectors)
        rows = np.arange(m)[:, None]
        seen = np.zeros((m, n + 1), bool)
        seen[:, n] = True  # stands for "no neighbour"
        seen[rows, start] = True
        nodes, distances = start, _distances(self.vectors, start, targets)
        opened = np.zeros(nodes.shape, bool)
        active = np.arange(m)
        best_nodes = np.full((m, breadth), n)
        best_distances = np.full((m, breadth), np.inf)
        while len(active):
            order = np.argsort(distances, axis=1, kind="stable")[:, :breadth]
            nodes, distances, opened = (np.take_along_axis(x, order, 1) for x in (nodes, distances, opened))
            waiting = np.where(opened | ~np.isfinite(distances), np.inf, distances)
            more = np.isfinite(waiting).any(axis=1)
            if not more.all():
                done = active[~more]
                best_nodes[done, :nodes.shape[1]] = np.where(np.isfinite(distances[~more]), nodes[~more], n)
                best_distances[done, :nodes.shape[1]] = distances[~more]
                active, nodes, distances, opened, waiting = (x[more] for x in (active, nodes, distances, opened, waiting))
                if not len(active):
                    break
            pick = np.argsort(waiting, axis=1, kind="stable")[:, :4]
            picked = np.where(np.isfinite(np.take_along_axis(waiting, pick, 1)), np.take_along_axis(nodes, pick, 1), n)
            np.put_along_axis(opened, pick, True, 1)
            found = self._neighbours(layer, picked).reshape(len(active), -1)
            found = np.sort(found, axis=1)
            fresh = ~seen[active[:, None], found]
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[active[:, None], found] = True
            width = max(1, int(fresh.sum(axis=1).max()))
            first = np.argsort(~fresh, axis=1, kind="stable")[:, :width]
            found, fresh = np.take_along_axis(found, first, 1), np.take_along_axis(fresh, first, 1)
            new = np.where(fresh, _distances(self.vectors, np.minimum(found, n - 1), targets[active]), np.inf)
            nodes, distances = np.hstack([nodes, found]), np.hstack([distances, new])
            opened = np.hstack([opened, ~fresh])
        return best_nodes, best_distances

    def _neighbours(self, layer: int, nodes: np.ndarray) -> np.ndarray:
        n = len(self.vectors)
        found = self.links[layer][np.minimum(nodes, n - 1)]
        return np.where((found < 0) | (nodes == n)[..., None], n, found)

    def search(self, targets: np.ndarray, breadth: int, down_to: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Walks down the layers, each one beginning where the one above ended."""
        at = np.full((len(targets), 1), self.entry)
        for layer in range(len(self.links) - 1, down_to, -1):
            at = self._search_layer(layer, targets, at, 8)[0][:, :1]
        return self._search_layer(down_to, targets, at, breadth)


def _diverse(vectors: np.ndarray, nodes: np.ndarray, distances: np.ndarray, width: int) -> np.ndarray:
    """Of each row's candidates, nearest first, up to width that are nearer to the row's node than to one another.

    Remaining places go to the nearest candidates passed over.
    """
    m, k = nodes.shape
    there = np.isfinite(distances)
    points = vectors[np.where(there, nodes, 0)]
    chosen = np.zeros((m, k), bool)
    blocked = ~there
    for j in range(k):
        take = ~blocked[:, j] & (chosen.sum(axis=1) < width)
        chosen[:, j] = take
        gap = points[:, j + 1:] - points[:, j:j + 1]
        blocked[:, j + 1:] |= take[:, None] & (np.einsum("mkd,mkd->mk", gap, gap) < distances[:, j + 1:])
    order = np.argsort(np.where(chosen, 0, np.where(there, 1, 2)), axis=1, kind="stable")[:, :width]
    return np.where(np.take_along_axis(there, order, 1), np.take_along_axis(nodes, order, 1), -1)


def build_graph(vectors: np.ndarray, width: int = LINKS, breadth: int = BUILD_BREADTH, seed: int = 0) -> Graph:
    """Inserts the vectors in growing batches: each is searched for in the graph so far and linked both ways."""
    n = len(vectors)
    top = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / math.log(width)).astype(int)
    order = np.argsort(-top, kind="stable")  # upper layers first, so that every batch finds a way down
    graph = Graph(vectors, [np.full((n, 2 * width if layer == 0 else width), -1) for layer in range(int(top.max()) + 1)], int(order[0]))
    done = 1
    while done < n:
        batch = order[done:min(n, 2 * done, done + 512)]
        for layer in range(int(top[batch].max()), -1, -1):
            new = batch[top[batch] >= layer]
            links = graph.links[layer]
            room = links.shape[1]
            nodes, distances = graph.search(vectors[new], breadth, layer)
            within = _distances(vectors, np.broadcast_to(new, (len(new), len(new))), vectors[new])  # the batch itself isn't in the graph yet
            np.fill_diagonal(within, np.inf)
            nodes, distances = np.hstack([nodes, np.broadcast_to(new, within.shape)]), np.hstack([distances, within])
            near = np.argsort(distances, axis=1, kind="stable")[:, :3 * width]
            own = _diverse(vectors, np.take_along_axis(nodes, near, 1), np.take_along_axis(distances, near, 1), width)
            links[new, :own.shape[1]] = own
            # Every chosen neighbour links back; one with too many links keeps a diverse choice.
            source = np.repeat(new, own.shape[1])[own.ravel() >= 0]
            target = own.ravel()[own.ravel() >= 0]
            changed, sizes = np.unique(target, return_counts=True)
            back = np.full((len(changed), int(sizes.max(initial=0))), -1)
            by = np.argsort(target, kind="stable")
            back[np.repeat(np.arange(len(changed)), sizes), np.arange(len(target)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = source[by]
            every = np.sort(np.hstack([links[changed], back]), axis=1)
            every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
            far = np.where(every < 0, np.inf, _distances(vectors, np.maximum(every, 0), vectors[changed]))
            near = np.argsort(far, axis=1, kind="stable")
            every, far = np.take_along_axis(every, near, 1), np.take_along_axis(far, near, 1)
            if every.shape[1] > room and np.isfinite(far[:, room]).any():
                full = np.isfinite(far[:, room])
                links[changed[full]] = _diverse(vectors, every[full], far[full], room)
                links[changed[~full]] = np.where(np.isfinite(far[~full]), every[~full], -1)[:, :room]
            else:
                links[changed, :min(room, every.shape[1])] = np.where(np.isfinite(far), every, -1)[:, :room]
        done += len(batch)
    return graph


def valid_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of rows whose vector is there, finite and not zero, as doubles."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.select(F.col(id_column).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def build_index(points: DataFrame, shard_vectors: int = SHARD_VECTORS, copies: int = 11) -> DataFrame:
    """One row for each shard: ids, vectors and links of its graph as flat arrays in bytes.

    Equal vectors are one node, which lists its `copies` least ids: they are
    at the same distance from any query, ties go to the least id, and so no
    further copy can be among the copies - 1 nearest others. Shards hold
    vectors of one length, about shard_vectors of them.
    """
    place = Window.partitionBy("vector").orderBy("id")
    least = points.withColumn("place", F.row_number().over(place)).where(F.col("place") <= copies)
    nodes = stored(least.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, math.ceil(nodes.count() / shard_vectors))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_list())
        graph = build_graph(vectors)
        sizes = rows["ids"].map(len).to_numpy(np.int64)
        return pd.DataFrame({
            "width": [vectors.shape[1]], "shard": [int(rows["shard"].iloc[0])], "entry": [graph.entry], "layers": [len(graph.links)],
            "vectors": [vectors.tobytes()], "sizes": [sizes.tobytes()], "ids": [np.concatenate(rows["ids"].to_list()).astype(np.int64).tobytes()],
            "links": [b"".join(x.astype("<i4").tobytes() for x in graph.links)]})

    dealt = nodes.select(F.size("vector").alias("width"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")
    return stored(dealt.groupBy("width", "shard").applyInPandas(
        build, "width int, shard int, entry int, layers int, vectors binary, sizes binary, ids binary, links binary"))


def _read_graph(row) -> tuple[Graph, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(row.vectors).reshape(-1, row.width)
    flat, n, links = np.frombuffer(row.links, "<i4"), len(vectors), []
    for layer in range(int(row.layers)):
        width = 2 * LINKS if layer == 0 else LINKS
        links.append(flat[:n * width].reshape(n, width))
        flat = flat[n * width:]
    return Graph(vectors, links, int(row.entry)), np.frombuffer(row.sizes, np.int64), np.frombuffer(row.ids, np.int64)


def _found(graph: Graph, sizes: np.ndarray, ids: np.ndarray, query_ids: np.ndarray, targets: np.ndarray, k: int, breadth: int) -> pd.DataFrame:
    """The k nearest rows that the graph finds for each target, ties to the least id."""
    nodes = graph.search(targets, breadth)[0]
    query, place = np.nonzero(nodes < len(sizes))
    node = nodes[query, place]
    gap = graph.vectors[node] - targets[query]
    distance = np.sqrt((gap * gap).sum(axis=1))
    copies, first = sizes[node], (np.cumsum(sizes) - sizes)[node]
    each = np.repeat(np.arange(len(node)), copies)
    found = ids[first[each] + np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)]
    other = query_ids[query[each]] != found
    query, found, distance = query[each][other], found[other], distance[each][other]
    order = np.lexsort((found, distance, query))  # only now cut, so that ties beyond k are settled by id
    query = query[order]
    nearest = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pd.DataFrame({"query_id": query_ids[query[nearest]], "id": found[order][nearest], "distance": distance[order][nearest]})


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int = 10, breadth: int = BREADTH) -> DataFrame:
    """(query_id, rank, id, distance): for each query (id, vector) the k nearest rows found, but for the query's own id.

    A task reads one shard's graph and then a part of the queries, in blocks,
    and the nearest of all shards are kept. Distances are Euclidean, in double
    precision; ties go to the least id. Fewer than k rows come back where
    there are fewer. Equal queries each count; an empty index or no queries
    give no rows. Build the index with copies > k.
    """
    def pack_block(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"width": [len(rows["vector"].iloc[0])], "part": [int(rows["part"].iloc[0])], "query_ids": [rows["id"].to_numpy(np.int64).tobytes()],
                             "targets": [np.stack(rows["vector"].to_list()).tobytes()]})

    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    parts = math.ceil(blocks / PART_BLOCKS)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    packed = queries.withColumn("block", block).withColumn("part", (F.col("block") % parts).cast("int")).groupBy("block", F.size("vector")).applyInPandas(
        lambda rows: pack_block(rows), "width int, part int, query_ids binary, targets binary")
    graph_columns = [c for c in index.columns if c not in ("width", "shard")]
    no_graph = [F.lit(None).cast(index.schema[c].dataType).alias(c) for c in graph_columns]
    asked = packed.join(index.select("width", "shard"), "width").select("width", "shard", "part", "query_ids", "targets", *no_graph)
    none = F.lit(None).cast("binary")
    graphs = index.select("width", "shard", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), none.alias("query_ids"), none.alias("targets"), *graph_columns)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph = None
        for frame in frames:
            for row in frame.itertuples(index=False):
                if row.query_ids is None:
                    graph = _read_graph(row)
                else:
                    yield _found(*graph, np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.targets).reshape(-1, row.width), k, breadth)

    keys = ["width", "shard", "part"]
    met = graphs.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys, F.col("query_ids").isNotNull())
    found = met.mapInPandas(search, "query_id long, id long, distance double")
    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def neighbours_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest rows found for every hundredth embedding, among all others."""
    points = stored(valid_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding"))
    found = nearest_neighbours(build_index(points), points.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
