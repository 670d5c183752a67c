"""The tree of beginnings that conversations share, as for caching prompts.

Conversations are sorted by their turns, so those with a common beginning lie side
by side. Between neighbours runs an edge as deep as the turns they share. Each block
of neighbours takes its edges from the deepest up and unites what they join: where
components meet, the tree branches. A node that reaches the edge of its block may go
on in the next one; such nodes are added up afterwards, less what both sides counted.

Defined cases: rows without a conversation id are left out; a null role or text is
empty; of turns with the same number that with the smaller role and text comes first,
and repeated rows are turns of their own; a conversation without turns ends at the
root; other columns are ignored; an empty table has no tree. The hashes of one
conversation's turns, 16 bytes each, must fit in a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cardsift.llm.common import left_join_hot, saved

#: Bytes by which a turn is known.
TURN = 16
#: Ids written in one piece of a list that several blocks may continue.
PIECE = 1000
WHOLE, PART, ENDS, EDGE = range(4)
COLUMNS = {"kind": "int", "key": "binary", "parent": "binary", "depth": "long", "conv_id": "long", "parent_conv_id": "long",
           "n_convs": "long", "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "ends": "string", "words": "array<int>"}
SCHEMA = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def in_order(rows: DataFrame) -> DataFrame:
    """(conv_id, turns): one row for each conversation, its turns (role, text) in order; null numbers come first."""
    text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    turns = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), *text)))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(turns, lambda x: F.struct(x["role"], x["text"])).alias("turns"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations begin with in common; a sorts before b."""
    if b.startswith(a):
        return len(a) // TURN
    size = min(len(a), len(b))
    return int((np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)).argmax()) // TURN


def prefix_keys(turns: bytes, depth: int) -> list[bytes]:
    """A key for each beginning of a conversation, from none to ``depth`` turns."""
    state, keys = hashlib.blake2b(digest_size=TURN), []
    for k in range(depth + 1):
        keys.append(state.copy().digest())
        state.update(turns[k * TURN:(k + 1) * TURN])
    return keys


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame({name: pd.Series([row.get(name) for row in rows], dtype="Int64" if kind in ("int", "long") else object)
                         for name, kind in COLUMNS.items()})


def ids_hash(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def seam(before: bytes, words: np.ndarray, after: bytes) -> list[dict]:
    """What the nodes that two neighbouring blocks share counted twice, as negative counts.

    before and after: the turns of the last conversation of one block and the first of the next.
    """
    depth = shared_turns(before, after)
    keys = prefix_keys(before, depth)
    twice = np.append(np.cumsum(words[:depth][::-1])[::-1], 0)  # words from each turn on, as far as shared
    ended = -1 if depth * TURN == len(before) else 0
    return [{"kind": PART, "key": keys[d], "parent": keys[d - 1] if d else None, "depth": d, "n_convs": 0,
             "n_children": -1 if d < depth else 0, "n_leaves": ended, "saved_tokens": int(twice[max(d - 1, 0)])}
            for d in range(depth + 1)]


def block_tree(ids: list[int], turns: list[bytes], words: list[np.ndarray]) -> list[dict]:
    """All nodes of the tree over a block of sorted conversations.

    Nodes that hold the first or last conversation come as parts, with keys; the
    conversations that end there follow in pieces of their own.
    """
    size = len(ids)
    united = list(range(size))
    low, high, least, count = list(range(size)), list(range(size)), list(ids), [1] * size
    depth = [len(x) // TURN for x in turns]
    ending, children, leaves, below = [1] * size, [0] * size, [0] * size, [0] * size
    waiting: list[list[int]] = [[] for _ in ids]  # nodes whose parent is still growing
    first_keys, last_keys = prefix_keys(turns[0], depth[0]), prefix_keys(turns[-1], depth[-1])
    nodes: list[dict] = []
    above: list[int] = []

    def root(i: int) -> int:
        while united[i] != i:
            united[i] = united[united[i]]
            i = united[i]
        return i

    def rise(c: int, to: int) -> None:
        """Write down the nodes of a component that lie deeper than ``to``."""
        keys = first_keys if low[c] == 0 else last_keys if high[c] == size - 1 else None
        for d in range(depth[c], to, -1):
            leaves[c] = max(leaves[c], 1)
            below[c] += (count[c] - 1) * int(words[low[c]][d - 1]) if d else 0
            ended = ids[low[c]:low[c] + ending[c]]
            node = {"kind": WHOLE, "depth": d, "conv_id": least[c], "n_convs": count[c], "n_children": children[c],
                    "n_leaves": leaves[c], "saved_tokens": below[c]}
            if keys is None:
                node["ends"] = ids_hash(ended)
            else:
                node.update(kind=PART, key=keys[d], parent=keys[d - 1] if d else None)
                pieces.extend({"kind": ENDS, "key": keys[d], "conv_id": ended[at], "ends": ",".join(map(str, ended[at:at + PIECE]))}
                              for at in range(0, len(ended), PIECE))
            for child in waiting[c]:
                above[child] = len(nodes)
            waiting[c] = [len(nodes)]
            nodes.append(node)
            above.append(-1)
            ending[c], children[c] = 0, 1
        depth[c] = to

    pieces: list[dict] = []
    edges = np.array([shared_turns(a, b) for a, b in zip(turns, turns[1:])], np.int64)
    for i in np.argsort(-edges, kind="stable").tolist():
        a, b, d = root(i), root(i + 1), int(edges[i])
        rise(a, d)
        rise(b, d)
        if len(waiting[a]) < len(waiting[b]):
            waiting[a], waiting[b] = waiting[b], waiting[a]
        waiting[a].extend(waiting[b])
        waiting[b] = []
        united[b], high[a], least[a] = a, high[b], min(least[a], least[b])
        for total in (count, ending, children, leaves, below):
            total[a] += total[b]
    rise(root(0), -1)
    for node, parent in zip(nodes, above):
        if node["kind"] == WHOLE:
            if nodes[parent]["kind"] == WHOLE:
                node["parent_conv_id"] = nodes[parent]["conv_id"]
            else:
                node["parent"] = nodes[parent]["key"]
    return nodes + pieces


def _block_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last = None

    def edge(row: tuple, end: int) -> dict:
        return {"kind": EDGE, "conv_id": row[0], "key": row[1], "words": row[2], "depth": end}

    for batch in batches:
        ids, turns, words = batch["conv_id"].tolist(), batch["key"].tolist(), batch["words"].tolist()
        if not ids:
            continue
        first = (ids[0], turns[0], words[0])
        yield _frame([edge(first, 0)] if last is None else seam(last[1], last[2], first[1]))
        yield _frame(block_tree(ids, turns, words))
        last = (ids[-1], turns[-1], words[-1])
    if last is not None:
        yield _frame([edge(last, 1)])


def _seams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last = None
    for batch in batches:
        for row in batch.itertuples():
            if row.depth == 0 and last is not None:
                yield _frame(seam(last.key, last.words, row.key))
            last = row


def _joined_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each key's pieces, which follow each other in order."""
    key, state = None, hashlib.sha256()
    for batch in batches:
        for row in batch.itertuples():
            if key != row.key:
                if key is not None:
                    yield pd.DataFrame({"key": [key], "ends": [state.hexdigest()]})
                key, state = row.key, hashlib.sha256()
            else:
                state.update(b",")
            state.update(row.ends.encode())
    if key is not None:
        yield pd.DataFrame({"key": [key], "ends": [state.hexdigest()]})


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations: a node, from the root without turns down.

    conversations: conv_id, unique, and turns, an array of (role, text). A node is
    named by conv_id, the smallest of the n_convs conversations that begin so, and
    depth, its number of turns. parent_conv_id names the node one turn shorter.
    n_leaves and saved_tokens are totals over all nodes below and itself: the nodes
    without children, and the words that a cache of beginnings spares. ends_sha256
    is a hash of the ids of those conversations that end there, ascending.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", lambda x: F.md5(F.concat(F.length(x["role"]).cast("string"), F.lit(":"), x["role"], x["text"]))), "")).alias("key"),
        F.transform("turns", lambda x: F.size(F.regexp_extract_all(x["text"], F.lit("[^ \\t-\\r]+"), F.lit(0)))).alias("words"))
    turns = saved(turns, "turns")  # written first, as sorting by ranges reads them twice
    found = saved(turns.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInPandas(
        _block_trees, SCHEMA), "trees")

    edges = found.where(F.col("kind") == EDGE).repartition(1).sortWithinPartitions("key", "conv_id", "depth")  # two for each range
    parts = found.where(F.col("kind") == PART).union(edges.mapInPandas(_seams, SCHEMA))
    joined = parts.groupBy("key").agg(F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
                                      *[F.sum(name).alias(name) for name in COUNTS])
    ends = found.where(F.col("kind") == ENDS).select("key", "conv_id", "ends").repartition("key").sortWithinPartitions(
        "key", "conv_id").mapInPandas(_joined_ends, "key binary, ends string")
    joined = saved(joined.join(ends, "key", "left").withColumn("ends", F.coalesce("ends", F.lit(ids_hash([])))), "joined-nodes")

    whole = found.where(F.col("kind") == WHOLE)
    fields = ["conv_id", "depth", *COUNTS, "ends"]
    open_parent = whole.where("parent is not null").select("parent", *fields).union(joined.where("parent is not null").select("parent", *fields))
    parents = joined.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = whole.where("parent is null").select("parent_conv_id", *fields).union(
        left_join_hot(open_parent, parents, "parent", "conv_id").select("parent_conv_id", *fields)).union(
        joined.where("parent is null").select(F.lit(None).cast("long"), *fields))
    return nodes.select("conv_id", "depth", "parent_conv_id", *COUNTS, F.col("ends").alias("ends_sha256"))
