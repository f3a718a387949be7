"""Approximate nearest neighbours with robust-pruned directed graphs.

The vectors are dealt into shards of bounded size, and each shard builds a
graph: a greedy search for every point proposes neighbours, and pruning drops
a proposal if an edge already kept leads almost as close to it, so the edges
point in diverse directions. Every query walks the graph of every shard with a
beam, and the best of all shards remain. Equal vectors are one node, so that a
vector with many copies can't fill the edges around it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PAIRS = 1 << 20  # distances between proposals held at once
FOUND = "query_id long, vec_id long, score double"


def beam_search(points, graph, entries, queries, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query and their squared distances, nearest first.

    ``graph`` holds the neighbours of each node, filled up with -1; missing results are -1 at infinity.
    """
    count, rows = len(queries), np.arange(len(queries))
    nodes = np.full((count, beam), -1, np.int32)
    far = np.full((count, beam), np.inf, np.float32)
    open_ = np.zeros((count, beam), bool)
    seeds = entries[:beam]
    d = ((points[seeds][None] - queries[:, None]) ** 2).sum(2)
    order = d.argsort(1)
    nodes[:, : len(seeds)], far[:, : len(seeds)] = seeds[order], np.take_along_axis(d, order, 1)
    open_[:, : len(seeds)] = True
    while len(active := rows[open_.any(1)]):
        at = open_[active].argmax(1)
        open_[active, at] = False
        new = graph[nodes[active, at]]
        known = nodes[active]
        fresh = (new >= 0) & ~(new[:, :, None] == known[:, None, :]).any(2)
        gap = points[new] - queries[active][:, None]
        d = np.where(fresh, np.einsum("qrd,qrd->qr", gap, gap), np.inf)
        all_d = np.concatenate([far[active], d], 1)
        order = all_d.argsort(1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_d, order, 1)
        nodes[active] = np.take_along_axis(np.concatenate([known, np.where(fresh, new, -1)], 1), order, 1)
        open_[active] = np.take_along_axis(np.concatenate([open_[active], np.isfinite(d)], 1), order, 1)
    return nodes, far


def robust_prune(points, of, proposed, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each node of ``of`` from its row of proposals (-1: none)."""
    gap = points[proposed] - points[of][:, None]
    d = np.einsum("pcd,pcd->pc", gap, gap)
    d[(proposed < 0) | (proposed == of[:, None])] = np.inf
    order = d.argsort(1, kind="stable")
    proposed, d = np.take_along_axis(proposed, order, 1), np.take_along_axis(d, order, 1)
    repeated = np.zeros(d.shape, bool)  # equal nodes are equally far, so they stand together
    repeated[:, 1:] = proposed[:, 1:] == proposed[:, :-1]
    alive = np.isfinite(d) & ~repeated
    vectors = points[proposed]
    square = np.einsum("pcd,pcd->pc", vectors, vectors)
    between = square[:, :, None] + square[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
    kept, rows = np.full((len(of), degree), -1, np.int32), np.arange(len(of))
    for k in range(degree):
        pick = alive.argmax(1)
        some = alive[rows, pick]
        if not some.any():
            break
        kept[some, k] = proposed[rows, pick][some]
        alive &= slack * slack * between[rows, pick] > d
        alive[rows, pick] = False
    return kept


def build_graph(points, degree: int, beam: int, slack: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of each point, filled up with -1, and the nodes where searches start."""
    count, random = len(points), np.random.default_rng(seed)
    centre = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    entries = np.unique(np.append(random.choice(count, min(count, 8), replace=False), centre)).astype(np.int32)
    graph = random.integers(0, count, (count, degree), np.int32)
    for stretch in (1.0, slack):
        for of in np.array_split(random.permutation(count), -(-count // 512)):
            proposed, _ = beam_search(points, graph, entries, points[of], beam)
            graph[of] = robust_prune(points, of, np.concatenate([proposed, graph[of]], 1), degree, stretch)
            source, target = np.repeat(of, degree), graph[of].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = target.argsort(kind="stable")
            source, target = source[order], target[order]
            ends, first, many = np.unique(target, return_index=True, return_counts=True)
            by_width = many.argsort(kind="stable")  # so that a much named node does not widen the rows of others
            while len(by_width):
                rows = max(1, _PAIRS // (degree + int(many[by_width[-1]])) ** 2)
                part = by_width[-rows:]
                place = np.arange(int(many[part[-1]]))
                back = source[np.minimum(first[part, None] + place, len(source) - 1)]
                back = np.where(place < many[part, None], back, -1)
                graph[ends[part]] = robust_prune(
                    points, ends[part], np.concatenate([graph[ends[part]], back], 1), degree, stretch
                )
                by_width = by_width[:-rows]
    return graph, entries


def _usable(vector: Column) -> Column:
    """Not NULL, all components finite numbers, and at least one not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    shard_rows: int = 5000,
    degree: int = 32,
    build_beam: int = 64,
    beam: int = 128,
    slack: float = 1.2,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller identifier. A row is no neighbour of a query with its identifier.
    Rows without an identifier and vectors that are NULL, empty, zero or hold a
    NULL or non-finite component take no part, nor do vectors of another length
    than most. Of a repeated query identifier, the smallest vector is searched.
    """
    usable = lambda rows: rows.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    # A repeated row would take the place of another neighbour.
    rows, asked = usable(vectors).distinct(), usable(queries)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").head(64)
    length = lengths[0]["length"] if lengths else 0
    total = lengths[0]["n"] if lengths else 0
    shards = max(1, -(-total // shard_rows))
    rows = rows.where(F.size("vector") == length).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    )
    asked = (
        asked.where(F.size("vector") == length)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )

    def search(part: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if part.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        part = part.sort_values("vec_id")
        exact, node = np.unique(np.stack(part["vector"].to_list()), axis=0, return_inverse=True)
        node = node.ravel()
        order = node.argsort(kind="stable")  # the copies of each node by identifier
        ids, ends = part["vec_id"].to_numpy()[order], np.cumsum(np.bincount(node))
        starts = np.concatenate([[0], ends[:-1]])
        points = exact.astype(np.float32)
        graph, entries = build_graph(points, degree, build_beam, slack)
        targets = np.stack(wanted["vector"].to_list())
        nodes, _ = beam_search(points, graph, entries, targets.astype(np.float32), beam)
        out = []
        for query_id, target, near in zip(wanted["vec_id"], targets, nodes, strict=True):
            near = near[near >= 0]
            scores = np.sqrt(((exact[near] - target) ** 2).sum(1))
            found = [
                (score, i)
                for n, score in zip(near, scores, strict=True)
                for i in ids[starts[n] : min(ends[n], starts[n] + k + 1)]
                if i != query_id
            ]
            out += [(query_id, i, score) for score, i in sorted(found)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        rows.groupBy("shard")
        .cogroup(asked.groupBy("shard"))
        .applyInPandas(search, FOUND)
        .distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
