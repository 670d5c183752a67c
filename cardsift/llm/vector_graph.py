"""Near-duplicate embeddings by search in a pruned neighbour graph.

Vectors go to the shards of their nearest pivots, so that shards overlap. In a
shard, small overlapping clusters give each vector its near neighbours, pruned so
that a neighbour closer to one already chosen is left out; the lists of all
clusters are united into one flat graph. Greedy searches start from the clusters'
medoids and, once they reach vectors in range, expand to all in range that the
graph connects. Every reported link is verified in double precision. Recall is
audited against brute force for a set of vectors against all, each counted alike
and those with many links apart; while either recall is too low, the search is
repeated with more overlap.

Defined cases: vectors that are null, empty, zero, or that hold nulls or non-finite
numbers link with nothing; those of each length are searched apart from the others;
equal vectors are searched once and all link with each other; rows without an id get no component; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cardsift.llm.common import components, left_join_hot, saved

SHARD_ROWS = 2000
#: Bound on the pivots that every task holds.
MAX_PIVOTS = 4096
CLUSTER_ROWS = 500
DEGREE = 24
#: A candidate is left out if it is this many times closer to a chosen neighbour than to the vector itself.
PRUNE = 1.2
BEAM = 12
#: Vectors whose links are counted at once; a multiple of eight.
STRIPE = 512
AUDITED = 2000
#: Vectors with more links lie in a dense group, where recall says nothing about the others.
FEW_LINKS = 50
LEAST_RECALL = 0.99


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pruned(x: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of each row's candidates, nearest first, at most DEGREE that lie in different directions; -1 fills up."""
    chosen = np.full((len(x), DEGREE), -1, np.int32)
    count = np.zeros(len(x), np.int64)
    own = 1 - np.einsum("ijk,ik->ij", x[near], x)
    covered = np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        take = ~covered[:, j] & (count < DEGREE)
        chosen[take, count[take]] = near[take, j]
        count += take
        between = 1 - np.einsum("ijk,ik->ij", x[near[take]], x[near[take, j]])
        covered[take] |= PRUNE * between < own[take]
    return chosen


def graph(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """United neighbour lists over overlapping clusters, and the clusters' medoids."""
    edges, medoids = [], []
    todo = [np.arange(len(x))]
    while todo:
        rows = todo.pop()
        if len(rows) > CLUSTER_ROWS:
            pivots = x[rng.choice(rows, min(64, -(-2 * len(rows) // CLUSTER_ROWS)), replace=False)]
            two = np.argsort(-(x[rows] @ pivots.T), axis=1, kind="stable")[:, :2]
            parts = [rows[(two == k).any(axis=1)] for k in range(len(pivots))]
            if max(map(len, parts)) < 0.9 * len(rows):
                todo += [p for p in parts if len(p)]
                continue
            # Nearly equal vectors can't be told apart by pivots: deal them out, each part with a share of its neighbour's rows.
            todo += [rows[k:k + CLUSTER_ROWS] for k in range(0, len(rows), CLUSTER_ROWS // 2)]
            continue
        own = x[rows]
        medoids.append(rows[np.argmax(own @ own.mean(axis=0))])
        if len(rows) > 1:
            likeness = own @ own.T
            np.fill_diagonal(likeness, -2)
            near = np.argsort(-likeness, axis=1)[:, :min(2 * DEGREE, len(rows) - 1)]
            lists = pruned(own, near)
            a, b = np.nonzero(lists >= 0)
            edges.append(np.stack([rows[a], rows[lists[a, b]]]))
    pairs = np.concatenate(edges, axis=1) if edges else np.empty((2, 0), np.int64)
    pairs = np.unique(np.concatenate([pairs, pairs[::-1]], axis=1), axis=1)  # sorted by the first row
    width = max(1, int(np.bincount(pairs[0], minlength=len(x)).max(initial=1)))
    lists = np.full((len(x), width), -1, np.int32)
    lists[pairs[0], np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])] = pairs[1]
    return lists, np.unique(medoids)


def in_range(x: np.ndarray, lists: np.ndarray, medoids: np.ndarray, query: int, least: float) -> np.ndarray:
    """Vectors within range of one of them: a greedy walk from the nearest medoid, then all that the range connects."""
    seen = np.zeros(len(x), bool)
    seen[query] = True
    likeness = x[medoids] @ x[query]
    front = medoids[np.argsort(-likeness)[:BEAM]]
    front = np.union1d(front, lists[query][lists[query] >= 0])
    found, best = [], -2.0
    while len(front):
        front = front[~seen[front]]
        seen[front] = True
        likeness = x[front] @ x[query]
        found.append(front[likeness >= least])
        if not len(front) or (likeness.max() <= best and not len(found[-1])):
            break
        best = max(best, likeness.max())
        nearest = front[np.argsort(-likeness)[:BEAM]]
        front = np.unique(lists[np.union1d(nearest, found[-1])])
        front = front[front >= 0]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def linked(rows: pd.DataFrame, shard: int, least: float) -> pd.DataFrame:
    """(id, links, pairs, label) for a shard's vectors: linked rows and vectors counted here, and a vector they are connected with.

    A pair that shares several shards counts in the one with the smallest number.
    """
    x, ids, copies = unit(rows["v"]), rows["id"].to_numpy(), rows["n"].to_numpy()
    homes = np.stack(rows["homes"])
    lists, medoids = graph(x, np.random.default_rng(shard))
    label = np.arange(len(x))
    # A row of bits for each vector: those it found in range that count here.
    found = np.zeros((len(x), -(-len(x) // 8)), np.uint8)
    for i in range(len(x)):
        near = in_range(x, lists, medoids, i, least)
        if len(near):
            shared = np.where((homes[near][:, :, None] == homes[i]).any(axis=2), homes[near], np.iinfo(np.int32).max).min(axis=1)
            row = np.zeros(len(x), bool)
            row[near[shared == shard]] = True
            found[i] = np.packbits(row)
            labels = np.unique(label[np.append(near, i)])
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
    # A pair counts for both of its ends, whichever of them found the other.
    links, pairs = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    for low in range(0, len(x), STRIPE):
        part = slice(low, low + STRIPE)
        either = np.unpackbits(found[part], axis=1, count=len(x)).astype(bool)
        either |= np.unpackbits(found[:, low // 8:(low + STRIPE) // 8], axis=1)[:, :len(either)].T.astype(bool)
        pairs[part], links[part] = either.sum(axis=1), either @ copies
    return pd.DataFrame({"id": ids, "links": links, "pairs": pairs, "label": ids[label]})


def recall(found: pd.Series, expected: pd.Series) -> float:
    """The lower of two mean shares of links found: over vectors with few links, and over those with many."""
    linked = expected[expected > 0]
    shares = found.reindex(linked.index, fill_value=0) / linked
    return float(shares.groupby(linked > FEW_LINKS).mean().min()) if len(linked) else 1.0


def nearest(pivots: np.ndarray, overlap: int) -> Callable:
    """A function for the numbers of each vector's nearest pivots."""
    @F.pandas_udf("array<int>")
    def homes(v: pd.Series) -> pd.Series:
        return pd.Series(list(np.argsort(-(unit(v) @ pivots.T), axis=1, kind="stable")[:, :overlap].astype(np.int32)))
    return homes


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of (vec_id, embedding).

    n_links: other rows whose cosine is at least ``least``; component_id: the
    smallest vec_id reachable over links; kept: whether that is the row itself.
    """
    valid = ("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
             " and exists(embedding, x -> x != 0)")
    rows = vectors.select("vec_id", "embedding", F.coalesce(F.expr(valid), F.lit(False)).alias("valid"))
    keyed = saved(rows.select("vec_id", F.when(F.col("valid"), F.sha2(F.to_json(F.struct("embedding")), 256)).alias("key"),
                              F.when(F.col("valid"), F.col("embedding")).alias("v")), "vectors")
    distinct = saved(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.any_value("v").alias("v")), "vectors")
    result = None
    for row in distinct.groupBy(F.size("v").alias("size")).count().collect():  # a table has one or few lengths
        found = _linked_vectors(distinct.where(F.size("v") == row["size"]), least)
        result = found if result is None else result.union(found)
    if result is None:
        return keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    return left_join_hot(keyed.select("vec_id", "key"), result, "key", "vec_id").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _linked_vectors(distinct: DataFrame, least: float) -> DataFrame:
    """(key, n_links, component_id) of the vectors with links; distinct: key, id, n copies and v, all of one length."""
    size = distinct.count()
    sample = distinct.orderBy(F.xxhash64("key")).select("id", "v", "n").limit(min(max(-(-size // SHARD_ROWS), 1), MAX_PIVOTS)).toPandas()
    audited = distinct.orderBy(F.xxhash64("key", F.lit(1))).select("id", "v").limit(AUDITED).toPandas()
    pivots, asked = unit(sample["v"]), unit(audited["v"])

    def brute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(asked), np.int64)
        for batch in batches:
            total += ((asked @ unit(batch["v"]).T) >= least).sum(axis=1)
        yield pd.DataFrame({"id": audited["id"], "pairs": total})
    expected = distinct.select("v").mapInPandas(brute, "id long, pairs long").groupBy("id").agg(F.sum("pairs").alias("pairs")).toPandas()
    expected = expected.set_index("id")["pairs"] - 1  # each finds itself

    overlap = min(3, len(pivots))
    while True:
        homed = distinct.withColumn("homes", nearest(pivots, overlap)("v"))
        found = saved(homed.select("id", "n", "v", "homes", F.explode("homes").alias("shard")).groupBy("shard").applyInPandas(
            lambda key, rows: linked(rows, key[0], least), "id long, links long, pairs long, label long"), "links")
        counts = found.groupBy("id").agg(F.sum("links").alias("links"), F.sum("pairs").alias("pairs"))
        got = counts.where(F.col("id").isin(audited["id"].tolist())).toPandas().set_index("id")["pairs"]
        if recall(got, expected) >= LEAST_RECALL or overlap == len(pivots):
            break
        overlap = min(2 * overlap, len(pivots))
    reached = components(found.select(F.col("id").alias("a"), F.col("label").alias("b"))).withColumnRenamed("node", "id")
    # Whoever is connected has a link, even where it was found outside the shard in which it would count.
    return distinct.select("key", "id", "n").join(counts, "id").join(reached, "id", "left").select(
        "key", F.greatest(F.col("links") + F.col("n") - 1, F.col("component").isNotNull().cast("long")).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")).where("n_links > 0")
