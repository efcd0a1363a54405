"""Exact top-k search by inner product, in M-trees of bounded size."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import column_function, expand_rows, staged, table

FANOUT = 16
SLACK = 1e-6  # relative; float distances may be off by far less


@dataclass
class Tree:
    """An M-tree over vectors whose distance falls as their inner product with a query grows.

    Each vector x gets one more coordinate, sqrt(m - x.x) with m the largest x.x. A query q,
    with 0 there, then has the squared distance q.q + m - 2 q.x, so the nearest vectors are
    those with the highest product. Nodes are pages: a leaf is a range of objects, an inner
    node a range of nodes. Each has a routing object, a covering radius and its distance to
    the routing object above; each object has its distance to its leaf's routing object.
    """

    ids: np.ndarray
    vectors: np.ndarray
    to_leaf: np.ndarray
    routing: np.ndarray
    radius: np.ndarray
    to_parent: np.ndarray
    start: np.ndarray
    end: np.ndarray
    leaf: np.ndarray

    @classmethod
    def build(cls, ids: list[int], vectors: list[list[int]], page_rows: int) -> Tree:
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        ids_, rows = np.array(ids, np.int64)[order], np.array(vectors, np.int64).reshape(len(ids), -1)[order]
        points = _lifted(rows)
        placed, to_leaf = [], []
        nodes: list[list] = [[0, 0.0, 0.0, 0, 0, False]]
        members = [np.arange(len(ids_))]
        at = done = 0
        while at < len(nodes):
            own = members[at]
            centre = points[nodes[at][0]]
            away = np.sqrt(((points[own] - centre) ** 2).sum(axis=1))
            nodes[at][1] = float(away.max())
            if len(own) <= page_rows:
                nodes[at][3:] = [done, done + len(own), True]
                placed.append(own)
                to_leaf.append(away)
                done += len(own)
            else:
                parts = min(FANOUT, 1 + -(-len(own) // page_rows))
                heads = own[:: -(-len(own) // parts)]
                nearest = ((points[own, None, :] - points[None, heads, :]) ** 2).sum(axis=2).argmin(axis=1)
                if (nearest == nearest[0]).all():  # equal vectors: any even cut will do
                    nearest = np.arange(len(own)) * len(heads) // len(own)
                first = len(nodes)
                for k, head in enumerate(heads):
                    if len(part := own[nearest == k]):
                        nodes.append([head, 0.0, float(np.sqrt(((points[head] - centre) ** 2).sum())), 0, 0, False])
                        members.append(part)
                nodes[at][3:5] = [first, len(nodes)]
            at += 1
        layout = np.concatenate(placed)
        place = np.empty(len(layout), np.int64)
        place[layout] = np.arange(len(layout))
        routing, radius, to_parent, start, end, leaf = (np.array(c) for c in zip(*nodes, strict=True))
        return cls(ids_[layout], rows[layout], np.concatenate(to_leaf), place[routing], radius, to_parent, start, end, leaf)

    def prepare(self) -> None:
        self.points = _lifted(self.vectors)
        self.top = float((self.vectors.astype(float) ** 2).sum(axis=1).max())
        exact = np.abs(self.vectors).max(initial=1).astype(float) ** 2 * self.vectors.shape[1] < 2**50
        self.numbers = self.vectors.astype(float) if exact else self.vectors

    def search(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (id, product), without the query's own id; ties go to smaller ids.

        Nodes are opened in the order of the least distance they may hold, until that is
        beyond the k-th best. Stored distances to the routing object above rule out entries,
        by the triangle inequality, before their own distance is worked out.
        """
        total = float(query @ query) + self.top
        slack = SLACK * np.sqrt(total) + SLACK
        point = np.append(query, 0).astype(float)
        numbers = query.astype(self.numbers.dtype)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, self.numbers.dtype)
        reach = np.inf
        queue = [(0.0, 0, float(np.sqrt(((self.points[self.routing[0]] - point) ** 2).sum())))]
        while queue:
            least, node, away = heapq.heappop(queue)
            if least > reach:
                break
            span = slice(self.start[node], self.end[node])
            if not self.leaf[node]:
                may = np.abs(away - self.to_parent[span]) - self.radius[span] <= reach
                children = np.flatnonzero(may) + span.start
                distances = np.sqrt(((self.points[self.routing[children]] - point) ** 2).sum(axis=1))
                bounds = np.maximum(least, distances - self.radius[children])
                for entry in zip(bounds.tolist(), children.tolist(), distances.tolist(), strict=True):
                    if entry[0] <= reach:
                        heapq.heappush(queue, entry)
                continue
            ids, vectors = self.ids[span], self.numbers[span]
            if reach < np.inf:
                may = np.abs(away - self.to_leaf[span]) <= reach
                if not may.all():
                    ids, vectors = ids[may], vectors[may]
            products = vectors @ numbers
            good = ids != own
            if len(best) == k:
                good &= products >= best[-1]
            if good.any():
                best_ids, best = np.append(best_ids, ids[good]), np.append(best, products[good])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
                if len(best) == k:
                    reach = np.sqrt(max(0.0, total - 2 * float(best[-1]))) + slack
        return [(int(i), int(p)) for i, p in zip(best_ids, best, strict=True)]


def _lifted(vectors: np.ndarray) -> np.ndarray:
    squares = (vectors.astype(float) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, squares.max(initial=0) - squares))]).astype(float)


PAGES = "ids:binary,vectors:binary,to_leaf:binary,routing:binary,radius:binary,to_parent:binary,start:binary,end:binary,leaf:binary"
KINDS = dict(ids="i8", vectors="i8", to_leaf="f8", routing="i8", radius="f8", to_parent="f8", start="i8", end="i8", leaf="?")


def build_index(vectors: DataFrame, max_routes: int = 256, tree_rows: int = 8192, page_rows: int = 512) -> DataFrame:
    """(width, pages), one row per tree, for ``vectors`` (id bigint, vector array<bigint>).

    Vectors go to the nearest of up to ``max_routes`` sampled ones. Where that are more than
    ``tree_rows``, they are dealt over several trees, so no task gets a whole hot region.
    Every vector is in one tree, but for those without components, which take no part.
    """
    vectors = vectors.where(F.size("vector") > 0)
    routes = min(max_routes, max(1, round(vectors.count() / tree_rows)))
    heads = [r.vector for r in vectors.orderBy(F.xxhash64("id"), "id").select("vector").limit(routes).collect()]
    by_width = {n: np.array([h for h in heads if len(h) == n], float) for n in {len(h) for h in heads}}

    def nearest(vector: list[int]) -> int:
        near = by_width.get(len(vector))
        return 0 if near is None else int(((near - np.array(vector, float)) ** 2).sum(axis=1).argmin())

    routed = staged(vectors.withColumn("route", column_function(nearest, "int")("vector")).withColumn("width", F.size("vector")), "routed-vectors")
    lots = routed.groupBy("width", "route").agg(F.ceil(F.count(F.lit(1)) / tree_rows).alias("parts"))
    small = F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")
    trees = (
        routed.join(lots, ["width", "route"])
        .select("width", "route", small, "id", "vector")
        .groupBy("width", "route", "part")
        .agg(F.collect_list("id").alias("ids"), F.collect_list("vector").alias("vectors"))
    )

    def pages(ids: list[int], rows: list[list[int]]) -> tuple:
        tree = Tree.build(ids, rows, page_rows)
        return tuple(np.ascontiguousarray(getattr(tree, n), np.dtype(t)).tobytes() for n, t in KINDS.items())

    built = trees.select("width", "route", "part", column_function(pages, f"struct<{PAGES}>")("ids", "vectors").alias("pages"))
    return staged(built, "metric-pages").select("width", "pages")


def search(index: DataFrame, queries: DataFrame, k: int, block_rows: int = 1024) -> DataFrame:
    """(query_id, rank, id, product): the ``k`` highest inner products of each query.

    ``queries``: (id, vector). Queries travel in blocks to every tree, which keeps its own
    best ``k`` for each; only those are compared across trees. A query's own id, and vectors
    of another length, are no candidates. Queries without components find nothing. An id is one
    query, with its smallest vector, however many rows have it; in the index each row counts.
    """
    queries = queries.where(F.size("vector") > 0).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-queries.count() // block_rows))
    packed = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list("id").alias("query_ids"), F.collect_list("vector").alias("query_vectors")
    )
    # One row per tree and block: a given set of queries against all rows.
    targets = index.select("width", "pages.*", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))
    pairs = targets.join(packed, "block").drop("block")

    def find(width: int, *columns: object) -> Iterator[tuple]:
        pages, (ids, vectors) = columns[: len(KINDS)], columns[len(KINDS) :]
        arrays = {n: np.frombuffer(b, np.dtype(t)) for (n, t), b in zip(KINDS.items(), pages, strict=True)}
        arrays["vectors"] = arrays["vectors"].reshape(-1, width)
        tree = Tree(**arrays)
        tree.prepare()
        for own, vector in zip(ids, vectors, strict=True):
            if len(vector) == width:
                for other, product in tree.search(own, np.array(vector, np.int64), k):
                    yield own, other, product

    found = expand_rows(pairs, find, "query_id bigint, id bigint, product bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("product"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "product")


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """floor(scale * x) for each component; null if one of them is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings most like every fiftieth one.

    Embeddings that are null or hold null or non-finite components take no part.
    """
    rows = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), whole_numbers("embedding").alias("vector"))
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL")
    found = search(build_index(rows), rows.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("product").alias("score"))
