"""Exact top-k inner-product search with ball trees.

A ball with centre c and radius r bounds the inner product with a query q by q.c + |q| r. The
top of a ball tree over a sample cuts the candidates into cells, and each cell's ball is then
measured over all of its members. Large cells are dealt into shards, each with its own tree,
which a search follows best bound first as far as the query's current k-th score allows.

The search runs in two rounds. A query first visits the cell with the highest bound. The k-th
score found there goes with it into the second round, to the cells whose bound still reaches
it; most queries never see the others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.functions.steps import kept

LEAF = 64
NONE = np.iinfo(np.int64).min


def integer_vectors(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Cells:
    """Balls that cover all candidates, for each length of vectors, and the shards they fill."""

    def __init__(self, sample: list[np.ndarray], shards: int):
        self.centres: dict[int, np.ndarray] = {}
        for width in {len(vector) for vector in sample}:
            values = np.array([vector for vector in sample if len(vector) == width], np.float64)
            parts = [np.arange(len(values))]
            while len(parts) * 2 <= min(shards, len(values) // 4):
                parts = [half for rows in parts for half in BallTree.halves(values, rows)]
            self.centres[width] = np.array([values[rows].mean(axis=0) for rows in parts if len(rows)])
        self.radii: dict[int, np.ndarray] = {}
        self.first: dict[int, np.ndarray] = {}  # first shard of each cell, and one past the last

    def centres_for(self, width: int) -> np.ndarray:
        return self.centres.get(width, np.zeros((1, width)))  # lengths missing in the sample have one cell

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector and the distance from its centre."""
        centres, values = self.centres_for(vectors.shape[1]), vectors.astype(np.float64)
        cell = np.argmin((centres**2).sum(axis=1) - 2 * values @ centres.T, axis=1)
        return cell, np.linalg.norm(values - centres[cell], axis=1)

    def measure(self, rows: list, shard_rows: int) -> None:
        """Take over (width, cell, members, radius) of all cells with candidates."""
        shard = 0
        for width in sorted({row.width for row in rows}):
            members = {row.cell: row for row in rows if row.width == width}
            radii, first = [], [shard]
            for cell in range(len(self.centres_for(width))):
                row = members.get(cell)
                radii.append(row.radius if row else -np.inf)  # an empty cell attracts no query
                shard += math.ceil(row.members / shard_rows) if row else 0
                first.append(shard)
            self.radii[width], self.first[width] = np.array(radii), np.array(first)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """At least the highest inner product of each query in each cell."""
        centres, radii = self.centres_for(queries.shape[1]), self.radii[queries.shape[1]]
        values = queries.astype(np.float64)
        norms = np.linalg.norm(values, axis=1)[:, None]
        reach = np.where(np.isfinite(radii), norms * np.maximum(radii, 0), -np.inf)
        return values @ centres.T + reach + 1e-9 * (1 + norms * (np.linalg.norm(centres, axis=1) + np.maximum(radii, 0)))


def by_width(vectors: pd.Series):
    """(rows, matrix) of the vectors of each length."""
    widths = vectors.map(len).to_numpy()
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield rows, np.stack(vectors.iloc[rows])


def top_k(
    candidates: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 4_096, most_cells: int = 1_024
) -> DataFrame:
    """The `k` best candidates of each query: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and vector (array<long>). A query's own vec_id is no candidate.
    Ties go to the smaller vec_id; queries with fewer candidates return all of them. Rows
    with a null vector take no part, and vectors of different lengths never meet. A vec_id
    repeated among the candidates can take several ranks; repeated queries are answered once.
    The sample that cuts the cells holds about 16 vectors for each of `most_cells` at most.
    """
    candidates = candidates.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    queries = queries.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    queries = queries.dropDuplicates(["vec_id"])
    shards = min(most_cells, max(1, math.ceil(candidates.count() / shard_rows)))
    sample = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(16 * shards).toPandas()
    cells = Cells(list(sample["vector"]), shards)

    @F.pandas_udf("width int, cell int, distance double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"width": vectors.map(len), "cell": 0, "distance": 0.0}, index=range(len(vectors)))
        for rows, matrix in by_width(vectors):
            found.loc[rows, "cell"], found.loc[rows, "distance"] = cells.nearest(matrix)
        return found

    placed = kept(candidates.select("vec_id", "vector", place("vector").alias("place")).select("vec_id", "vector", "place.*"))
    balls = placed.groupBy("width", "cell").agg(F.count("*").alias("members"), F.max("distance").alias("radius"))
    cells.measure(balls.collect(), shard_rows)  # a row for each cell

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series, width: pd.Series, cell: pd.Series) -> pd.Series:
        first = np.array([cells.first[w][c] for w, c in zip(width, cell)], np.int64)
        size = np.array([cells.first[w][c + 1] for w, c in zip(width, cell)], np.int64) - first
        return pd.Series(first + ids.to_numpy() % size)

    @F.pandas_udf("array<int>")
    def route(vectors: pd.Series, bound: pd.Series) -> pd.Series:
        """Shards to visit: those of the best cell, or of all others that reach the bound."""
        visits = [[]] * len(vectors)
        for rows, matrix in by_width(vectors):
            if matrix.shape[1] not in cells.first:
                continue
            first, highest = cells.first[matrix.shape[1]], cells.bounds(matrix)
            best = highest.argmax(axis=1)
            for at, row in enumerate(rows):
                if pd.isna(bound.iloc[row]):
                    chosen = [best[at]]
                else:
                    chosen = np.flatnonzero(highest[at] >= (-np.inf if bound.iloc[row] == NONE else bound.iloc[row]))
                    chosen = chosen[chosen != best[at]]
                visits[row] = [shard for cell in chosen for shard in range(first[cell], first[cell + 1])]
        return pd.Series(visits)

    # The hash of an id spreads a cell's members evenly over its shards.
    sharded = placed.select("vec_id", "vector", shard_of(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)), "width", "cell").alias("shard"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = BallTree(np.stack(right["vector"]), right["vec_id"].to_numpy())
        return tree.search(np.stack(left["query"]), left["query_id"].to_numpy(), left["bound"].to_numpy(), k)

    def visit(asked: DataFrame) -> DataFrame:
        """Search the shards on each query's route, in blocks of queries of bounded size."""
        routed = asked.select("query_id", "query", "bound", F.explode(route("query", "known")).alias("shard"))
        blocks = routed.groupBy("shard").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("blocks"))
        left = routed.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int"))
        right = sharded.join(blocks, "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        keys = ["shard", "block"]
        found = left.drop("blocks").groupBy(keys).cogroup(right.drop("blocks").groupBy(keys))
        return found.applyInPandas(search, "query_id long, vec_id long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    nothing = F.lit(None).cast("long")
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.lit(NONE).alias("bound"), nothing.alias("known"))
    near = kept(ranked(visit(asked)).drop("rank"))
    reached = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
    bound = F.coalesce("kth", F.lit(NONE))
    further = visit(asked.drop("bound", "known").join(reached, "query_id", "left").withColumns({"bound": bound, "known": bound}))
    return ranked(near.union(further)).select("query_id", "rank", "vec_id", "score")


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is exact, and much faster, below 2**53."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    if largest * max(left.shape[1], 1) < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


class BallTree:
    """Node i has the children 2i + 1 and 2i + 2; all leaves lie on the last level."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.depth = max(0, math.ceil(math.log2(max(1, len(ids) / LEAF))))
        level = [np.arange(len(ids))]
        values = vectors.astype(np.float64)
        centres, radii = [], []
        for depth in range(self.depth + 1):
            for rows in level:
                centre = values[rows].mean(axis=0) if len(rows) else np.zeros(values.shape[1])
                distances = np.linalg.norm(values[rows] - centre, axis=1)
                centres.append(centre)
                radii.append(distances.max(initial=0.0))
            if depth < self.depth:
                level = [half for rows in level for half in self.halves(values, rows)]
        self.centres, self.radii, self.leaves = np.array(centres), np.array(radii), level
        self.vectors, self.ids = vectors, ids

    @staticmethod
    def halves(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split at the median along the line from the farthest vector to its own farthest."""
        if len(rows) < 2:
            return rows, rows[:0]
        far = values[rows[np.argmax(np.linalg.norm(values[rows] - values[rows].mean(axis=0), axis=1))]]
        other = values[rows[np.argmax(np.linalg.norm(values[rows] - far, axis=1))]]
        ordered = rows[np.argsort(values[rows] @ (other - far), kind="stable")]
        return ordered[: len(rows) // 2], ordered[len(rows) // 2 :]

    def search(self, queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, k: int) -> pd.DataFrame:
        """Up to `k` best vectors of each query that score at least its bound."""
        values = queries.astype(np.float64)
        norms = np.linalg.norm(values, axis=1)
        limit = np.where(bounds == NONE, -np.inf, bounds.astype(np.float64))
        ceiling = values @ self.centres.T + norms[:, None] * self.radii
        ceiling += 1e-9 * (1 + norms[:, None] * (np.linalg.norm(self.centres, axis=1) + self.radii))
        query, node = np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64)
        for _ in range(self.depth):  # branch, leaving out balls below the bound
            useful = ceiling[query, node] >= limit[query]
            query, node = query[useful], node[useful]
            query, node = np.tile(query, 2), np.concatenate([2 * node + 1, 2 * node + 2])
        order = np.lexsort((-ceiling[query, node], query))  # best balls first
        query, node = query[order], node[order]
        turn = np.arange(len(query)) - np.searchsorted(query, query)

        scores = np.full((len(queries), k), NONE)
        ids = np.zeros((len(queries), k), dtype=np.int64)
        first_leaf = (1 << self.depth) - 1
        for step in range(int(turn.max(initial=-1)) + 1):
            now = np.flatnonzero(turn == step)
            now = now[ceiling[query[now], node[now]] >= limit[query[now]]]
            for leaf in np.unique(node[now]):
                asked, rows = query[now[node[now] == leaf]], self.leaves[leaf - first_leaf]
                new = products(queries[asked], self.vectors[rows])
                new[query_ids[asked][:, None] == self.ids[rows]] = NONE
                all_scores = np.hstack([scores[asked], new])
                all_ids = np.hstack([ids[asked], np.broadcast_to(self.ids[rows], new.shape)])
                best = np.lexsort((all_ids, ~all_scores))[:, :k]  # ~x falls as x rises
                scores[asked] = np.take_along_axis(all_scores, best, axis=1)
                ids[asked] = np.take_along_axis(all_ids, best, axis=1)
                kth = scores[asked, -1]
                limit[asked] = np.maximum(limit[asked], np.where(kth == NONE, -np.inf, kth.astype(np.float64)))
        row, column = np.nonzero((scores != NONE) & (scores >= limit[:, None]))
        return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[row, column], "score": scores[row, column]})
