"""Approximate nearest neighbours by one small-world graph per shard.

Vectors are dealt to shards of bounded size.  Each shard builds a hierarchical
navigable small-world graph (Malkov and Yashunin, 2018), kept as flat arrays of
neighbour numbers, one array per level.  Queries visit every shard in blocks,
and each query's best results over all shards are merged.

Largest inner product is turned into nearness between vectors of equal length
by one more dimension, sqrt(longest^2 - length^2) (Bachrach et al., 2014).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import saved


@dataclass
class Graph:
    """Vectors of one shard, and per level the neighbours of each node (-1: none), nearest first not implied.

    Nodes are ordered by their highest level, so level k holds the first
    len(levels[k]) nodes.
    """

    vectors: np.ndarray
    levels: list[np.ndarray]

    def search(self, queries: np.ndarray, breadth: int, level: int = 0, start: np.ndarray | None = None,
               upto: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Nodes near each query and their inner products, best first; all queries take each step together.

        Descends from the top level to ``level``; ``upto`` leaves out later nodes.
        """
        count = len(queries)
        if start is None:
            start = np.zeros((count, 1), np.int64)
            for k in range(len(self.levels) - 1, level, -1):
                start = self.search(queries, 4, k, start)[0][:, :1]
        links = self.levels[level]
        seen = np.zeros((count, len(links) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        rows = np.arange(count)[:, None]
        seen[rows, start] = True
        nodes = np.full((count, breadth), -1, np.int64)
        score = np.full((count, breadth), -np.inf, np.float32)
        width = min(breadth, start.shape[1])
        nodes[:, :width] = start[:, :width]
        score[:, :width] = np.einsum("qd,qkd->qk", queries, self.vectors[start[:, :width]])
        fresh = nodes >= 0
        active = np.arange(count)
        while len(active):
            open_score = np.where(fresh[active], score[active], -np.inf)
            best = open_score.argmax(axis=1)
            more = np.isfinite(open_score[np.arange(len(active)), best])
            active, best = active[more], best[more]
            if not len(active):
                break
            fresh[active, best] = False
            near = links[nodes[active, best]].astype(np.int64)
            new = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            value = np.where(new, np.einsum("qd,qkd->qk", queries[active], self.vectors[near]), -np.inf)
            all_nodes = np.hstack([nodes[active], np.where(new, near, -1)])
            all_score = np.hstack([score[active], value.astype(np.float32)])
            all_fresh = np.hstack([fresh[active], new])
            keep = np.argpartition(-all_score, breadth - 1, axis=1)[:, :breadth]
            line = np.arange(len(active))[:, None]
            nodes[active], score[active] = all_nodes[line, keep], all_score[line, keep]
            fresh[active] = all_fresh[line, keep]
        order = np.argsort(-score, axis=1, kind="stable")
        return nodes[rows, order], score[rows, order]


def _spread(vectors: np.ndarray, nodes: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` neighbours per row, best first, skipping those nearer to one already chosen."""
    near = vectors[nodes]
    between = np.einsum("nad,nbd->nab", near, near)
    valid = (nodes >= 0) & np.isfinite(score)
    chosen = np.zeros(nodes.shape, bool)
    for k in range(nodes.shape[1]):
        closest = np.where(chosen, between[:, k], -np.inf).max(axis=1)
        chosen[:, k] = valid[:, k] & (closest < score[:, k]) & (chosen.sum(axis=1) < most)
    # Fill what is left with the best of the skipped.
    rank = np.where(chosen, 0, np.where(valid, 1, 2)) * nodes.shape[1] + np.arange(nodes.shape[1])
    order = np.argsort(rank, axis=1)[:, :most]
    picked = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(nodes, order, 1), -1)
    return np.pad(picked, ((0, 0), (0, max(0, most - picked.shape[1]))), constant_values=-1)


def build_graph(vectors: np.ndarray, links: int = 16, breadth: int = 64, seed: int = 5) -> Graph:
    """Insert all vectors (of equal length) in growing batches that search the graph as it stands."""
    count = len(vectors)
    top = np.floor(-np.log(1 - np.random.default_rng(seed).random(count)) / np.log(links)).astype(int)
    sizes = [count] + [max(1, int((top >= k).sum())) for k in range(1, top.max() + 1)]
    graph = Graph(vectors, [])
    # From the top level down, each level is built whole; the levels above guide the search.
    for level in reversed(range(len(sizes))):
        size, most = sizes[level], links * 2 if level == 0 else links
        table = np.full((size, most), -1, np.int32)
        done = min(size, 2 * most)
        sums = vectors[:done] @ vectors[:done].T
        np.fill_diagonal(sums, -np.inf)
        order = np.argsort(-sums, axis=1)
        table[:done] = _spread(vectors, order, np.take_along_axis(sums, order, 1), most)
        above = graph.levels
        while done < size:
            batch = np.arange(done, min(size, done + max(most, min(done, 512))))
            graph.levels = [table, *above]
            nodes, score = graph.search(vectors[batch], breadth)
            inside = vectors[batch] @ vectors[batch].T
            np.fill_diagonal(inside, -np.inf)
            near = np.argsort(-inside, axis=1)[:, :links]
            nodes = np.hstack([nodes, batch[near]])
            score = np.hstack([score, np.take_along_axis(inside, near, 1)])
            order = np.argsort(-score, axis=1)
            nodes, score = np.take_along_axis(nodes, order, 1), np.take_along_axis(score, order, 1)
            table[batch] = _spread(vectors, nodes, score, most)
            _link_back(vectors, table, batch, links)
            done = batch[-1] + 1
        graph.levels = [table, *above]
    return graph


def _link_back(vectors: np.ndarray, table: np.ndarray, batch: np.ndarray, links: int) -> None:
    """Make the links of new nodes mutual; nodes with too many choose again."""
    most = table.shape[1]
    target, source = table[batch][:, :links].ravel(), np.repeat(batch, min(links, most))
    target, source = target[target >= 0], source[target >= 0]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    owner, first, count = np.unique(target, return_index=True, return_counts=True)
    extra = np.full((len(owner), int(count.max(initial=0))), -1, np.int64)
    extra[np.repeat(np.arange(len(owner)), count), np.arange(len(target)) - np.repeat(first, count)] = source
    for k in range(0, len(owner), 1024):
        own = owner[k:k + 1024]
        nodes = np.hstack([table[own].astype(np.int64), extra[k:k + 1024]])
        nodes.sort(axis=1)
        nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
        score = np.where(nodes >= 0, np.einsum("nd,nkd->nk", vectors[own], vectors[nodes]), -np.inf)
        order = np.argsort(-score, axis=1)[:, :3 * most]
        table[own] = _spread(vectors, np.take_along_axis(nodes, order, 1), np.take_along_axis(score, order, 1), most)


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that can be compared."""
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where("vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) "
                   "and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 8192, breadth: int = 128) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, without the query's own row.

    Both tables need vec_id and embedding, of one dimension; other columns are
    ignored.  Returns query_id, rank (from 1), vec_id and score (the inner
    product in double precision); equal scores are ordered by vec_id.  Null and
    zero vectors and those with null or non-finite components take no part.

    Equal vectors are one node of the graph and stand for their k + 1 smallest
    ids, which are all that a result can hold.
    """
    usable = _usable(vectors)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = saved(usable.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
                  .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    length = F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + x * x))")
    count, longest = nodes.agg(F.count("*"), F.max(length)).first()
    shards = max(1, -(-count // shard_rows))
    wanted = _usable(queries)
    blocks = max(1, -(-wanted.count() // shard_rows))

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        x = np.array(group["embedding"].tolist())
        extra = np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(axis=1), 0))
        graph = build_graph(np.hstack([x, extra[:, None]]).astype(np.float32))
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "vectors": [x.tobytes()], "ids": [group["ids"].tolist()],
                             "links": [[level.tobytes() for level in graph.levels]], "rows": [[len(level) for level in graph.levels]]})
    index = saved(dealt.groupBy("shard").applyInPandas(
        build, "shard int, vectors binary, ids array<array<long>>, links array<binary>, rows array<int>"), "graphs")

    def look(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if not len(shard) or not len(block):
            return empty
        one = shard.iloc[0]
        exact = np.frombuffer(one["vectors"]).reshape(len(one["ids"]), -1)
        extra = np.sqrt(np.maximum(longest ** 2 - (exact ** 2).sum(axis=1), 0))
        levels = [np.frombuffer(raw, np.int32).reshape(n, -1) for raw, n in zip(one["links"], one["rows"])]
        graph = Graph(np.hstack([exact, extra[:, None]]).astype(np.float32), levels)
        out = []
        for at in range(0, len(block), 512):
            part = block.iloc[at:at + 512]
            q = np.array(part["embedding"].tolist())
            found, _ = graph.search(np.hstack([q, np.zeros((len(q), 1))]).astype(np.float32), max(breadth, k + 1))
            for query, vector, near in zip(part["vec_id"], q, found):
                near = near[near >= 0]
                score = (exact[near] * vector).sum(axis=1)
                # Nodes that tie with the last one needed stay: ids decide between them.
                best = score >= np.sort(score)[-min(k + 1, len(score))]
                ids = [(query, i, s) for n, s in zip(near[best], score[best]) for i in one["ids"][n] if i != query]
                out += sorted(ids, key=lambda r: (-r[2], r[1]))[:k]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]) if out else empty

    every_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    every_shard = wanted.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = every_block.groupBy("shard", "block").cogroup(every_shard.groupBy("shard", "block")) \
        .applyInPandas(look, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
