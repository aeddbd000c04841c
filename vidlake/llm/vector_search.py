"""Largest inner products of query vectors among all vectors, shard by shard.

All vectors are dealt to shards of a bounded size and the queries to blocks;
every block meets every shard once, where an index finds its best candidates.
Two indexes are offered.  Both work with distances, for which each vector gets
one more component that brings it to the length of the shard's longest: then the
largest inner product is the smallest distance.

* ``VantageTree``: each node splits the vectors by their distance to a vantage
  point.  A query skips the side that the triangle inequality rules out; a
  relaxation below one rules out more, at the price of missed neighbours.
* ``PivotAnnuli``: vectors are keyed by their nearest pivot and the distance to
  it, and cut into annuli.  A query expands annuli from the nearest on and stops
  when the triangle inequality rules out all that are left.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 8192
QUERY_BLOCK = 1024


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with that of ``b``."""
    return (a * b).sum(axis=1)


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same for rows of whole numbers, exactly; beyond 64 bits the limit of 64 bits."""
    if products(np.abs(a), np.abs(b)).max(initial=0.0) < 2**62:
        return products(a.astype(np.int64), b.astype(np.int64))
    limits = np.iinfo(np.int64)
    exact = (sum(int(x) * int(y) for x, y in zip(p, q, strict=True)) for p, q in zip(a, b, strict=True))
    return np.array([min(max(e, limits.min), limits.max) for e in exact], dtype=np.int64)


class Shard:
    """The distinct vectors of a shard, with the ids that share each of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        _, first, group = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        order = np.lexsort((ids, group))
        self.vectors, self.ids = vectors[first], ids[order]
        self.starts = np.append(np.searchsorted(group[order], np.arange(len(first))), len(ids))
        low, high = self.ids[self.starts[:-1]], self.ids[self.starts[1:] - 1]
        self.only_id, self.single = low, low == high
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.lift = np.sqrt(np.maximum(squares.max() - squares, 0.0))
        self.radius = float(np.sqrt(squares.max()))

    def distances(self, rows: np.ndarray, row: int) -> np.ndarray:
        """From the vectors of ``rows`` to that of ``row``, all brought to the same length."""
        product = self.vectors[rows] @ self.vectors[row] + self.lift[rows] * self.lift[row]
        return np.sqrt(np.maximum(2 * self.radius**2 - 2 * product, 0.0))


class Search:
    """The best candidates so far of one block of queries in one shard."""

    def __init__(self, shard: Shard, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.shard, self.ids, self.vectors, self.k = shard, ids, vectors, k
        self.scores = np.full((len(ids), len(shard.vectors)), -np.inf)
        self.best = np.full((len(ids), k), -np.inf)
        self.reach = np.einsum("ij,ij->i", vectors, vectors) + shard.radius**2
        self.rounding = 4 * (vectors.shape[1] + 2) * np.finfo(float).eps * self.reach  # most that a product can be off

    def visit(self, queries: np.ndarray, rows: np.ndarray) -> None:
        found = self.vectors[queries] @ self.shard.vectors[rows].T
        found[self.shard.single[rows] & (self.shard.only_id[rows] == self.ids[queries][:, None])] = -np.inf
        self.scores[np.ix_(queries, rows)] = found
        both = np.concatenate((self.best[queries], found), axis=1)
        self.best[queries] = np.partition(both, both.shape[1] - self.k, axis=1)[:, -self.k :]

    def distances(self, queries: np.ndarray, row: int) -> np.ndarray:
        return np.sqrt(np.maximum(self.reach[queries] - 2 * self.vectors[queries] @ self.shard.vectors[row], 0.0))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """How near a vector must be to change the best so far, whatever the distances lose by rounding."""
        return np.sqrt(np.maximum(self.reach[queries] - 2 * self.best[queries].min(axis=1), 0.0)) + 4 * np.sqrt(self.rounding[queries])

    def results(self, scored=products) -> pd.DataFrame:
        """At least the best ``k`` rows for each query, with scores summed alike for equal vectors."""
        worst = self.best.min(axis=1) - 2 * self.rounding
        q, u = np.nonzero((self.scores >= worst[:, None]) & np.isfinite(self.scores))
        score = np.concatenate([scored(self.vectors[q[i : i + 65536]], self.shard.vectors[u[i : i + 65536]]) for i in range(0, max(1, len(q)), 65536)])
        # The smallest ids of equal vectors are enough, one more for the query's own.
        held = np.minimum(self.shard.starts[u + 1] - self.shard.starts[u], self.k + 1)
        at = np.repeat(self.shard.starts[u] - np.append(0, np.cumsum(held)[:-1])[: len(held)], held) + np.arange(held.sum())
        out = pd.DataFrame({"query_id": np.repeat(self.ids[q], held), "vec_id": self.shard.ids[at], "score": np.repeat(score, held)})
        return out[out["query_id"] != out["vec_id"]]


class VantageTree:
    LEAF = 256

    def __init__(self, shard: Shard, relaxation: float = 1.0):
        self.shard, self.relaxation = shard, relaxation
        self.root = self._built(np.random.default_rng(0).permutation(len(shard.vectors)))

    def _built(self, rows: np.ndarray):
        if len(rows) <= self.LEAF:
            return rows
        d = self.shard.distances(rows, rows[0])
        order = np.argsort(d, kind="stable")
        half = len(rows) // 2
        return rows[0], d[order[half - 1]], d[order[half]], self._built(rows[order[:half]]), self._built(rows[order[half:]])

    def search(self, search: Search) -> None:
        self._descend(search, self.root, np.arange(len(search.ids)))

    def _descend(self, search: Search, node, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if isinstance(node, np.ndarray):
            search.visit(queries, node)
            return
        point, inner_end, outer_start, inner, outer = node
        d = search.distances(queries, point)
        inside = d < (inner_end + outer_start) / 2
        for near, far, mine, gap in ((inner, outer, inside, outer_start - d), (outer, inner, ~inside, d - inner_end)):
            self._descend(search, near, queries[mine])
            open_ = gap[mine] <= self.relaxation * search.bounds(queries[mine])
            self._descend(search, far, queries[mine][open_])


class PivotAnnuli:
    PIVOTS, WIDTH = 24, 256

    def __init__(self, shard: Shard):
        self.pivots = np.random.default_rng(0).permutation(len(shard.vectors))[: self.PIVOTS]
        every = np.arange(len(shard.vectors))
        distance = np.stack([shard.distances(every, p) for p in self.pivots])
        nearest, own = distance.argmin(axis=0), distance.min(axis=0)
        order = np.lexsort((own, nearest))
        cuts = np.searchsorted(nearest[order], np.arange(len(self.pivots) + 1))
        self.annuli = [(p, order[i : min(i + self.WIDTH, cuts[p + 1])]) for p in range(len(self.pivots)) for i in range(cuts[p], cuts[p + 1], self.WIDTH)]
        self.pivot = np.array([p for p, _ in self.annuli])
        self.start = np.array([own[rows[0]] for _, rows in self.annuli])
        self.end = np.array([own[rows[-1]] for _, rows in self.annuli])

    def search(self, search: Search) -> None:
        queries = np.arange(len(search.ids))
        to_pivot = np.stack([search.distances(queries, p) for p in self.pivots], axis=1)[:, self.pivot]
        gaps = np.maximum(np.maximum(self.start - to_pivot, to_pivot - self.end), 0.0)
        order = np.argsort(gaps, axis=1, kind="stable")
        for step in range(len(self.annuli)):
            following = order[queries, step]
            going = gaps[queries, following] <= search.bounds(queries)
            queries, following = queries[going], following[going]
            for a in np.unique(following):
                search.visit(queries[following == a], self.annuli[a][1])


def valid(vector: Column) -> Column:
    """Neither null nor empty, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def top_products(vectors: DataFrame, is_query: Column, k: int, index, whole: bool = False) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` largest inner products.

    ``vectors`` has vec_id and embedding, an array of finite doubles; vectors of
    different lengths are never compared.  ``is_query`` picks the queries, which
    are searched for among all rows with another id; ties go to the smaller id.
    ``index`` makes an index of a ``Shard``.  Fully repeated rows and null ids
    count once and not at all.  With ``whole`` the components are whole numbers
    and the scores exact 64-bit ones.
    """
    rows = vectors.where("vec_id IS NOT NULL").select("vec_id", F.col("embedding").cast("array<double>").alias("v")).distinct()
    rows = rows.withColumn("length", F.size("v"))
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    shards, blocks = -(-sizes["rows"] // SHARD) or 1, -(-sizes["queries"] // QUERY_BLOCK) or 1

    def dealt(frame: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(own_parts)).cast("int").alias(own)
        return frame.select("length", part, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other), "vec_id", "v")

    def best(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = Shard(candidates["vec_id"].to_numpy(), np.stack(candidates["v"].to_numpy()))
        search = Search(shard, queries["vec_id"].to_numpy(), np.stack(queries["v"].to_numpy()), k)
        index(shard).search(search)
        return search.results(whole_products if whole else products)

    keys = ["length", "shard", "block"]
    asked = dealt(rows.where(is_query), "block", blocks, "shard", shards).groupBy(*keys)
    found = dealt(rows, "shard", shards, "block", blocks).groupBy(*keys).cogroup(asked).applyInPandas(best, f"query_id long, vec_id long, score {'long' if whole else 'double'}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_by_tree(vectors: DataFrame, is_query: Column, k: int, relaxation: float = 1.0) -> DataFrame:
    """Approximate search with vantage-point trees; zero vectors take no part."""
    usable = vectors.where(valid(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    return top_products(usable, is_query, k, lambda shard: VantageTree(shard, relaxation))


def highest_by_annuli(vectors: DataFrame, is_query: Column, k: int, scale: int = 1024) -> DataFrame:
    """Exact search over vectors rounded down to multiples of 1 / ``scale``, as whole numbers."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = vectors.where(valid(F.col("embedding"))).select("vec_id", whole.alias("embedding"))
    return top_products(usable, is_query, k, PivotAnnuli, whole=True)
