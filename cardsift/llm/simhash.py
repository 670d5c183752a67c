"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are cut into a ring of segments. If two of them differ
in few bits, then from some segment on every chain of consecutive segments
stays within its share of the allowed differences. Candidates therefore meet
under keys that hold such a chain's beginning, and most are dismissed after a
chain of two or three segments, before all bits are compared.

Defined cases: a null or empty text has fingerprint 0 and links like any other;
rows without an id link with nothing; repeated rows get the same result; other
columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from cardsift.llm.common import components, left_join_hot, only_table, saved

SEGMENTS = 5
EDGES = [round(64 * i / SEGMENTS) for i in range(SEGMENTS + 1)]
#: Groups up to this size are compared pair by pair; larger ones are searched link by link.
SMALL_GROUP = 16
#: Shingles hashed at once, which bounds the memory that a very long text takes.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash over word shingles: each bit is the majority over their XXH64 hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    first, last = (ends - lengths)[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(first), CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(
            first[at:at + CHUNK], last[at:at + CHUNK])), ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(first)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp) for every row; fp is the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        only_table.cache_clear()
        for batch in texts:
            yield pd.Series([fingerprint(x, shingle_words) for x in batch], dtype="int64")
    return docs.select("doc_id", hashed("text").alias("fp"))


def _segment(fp: Column, low: int, high: int) -> Column:
    return F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << (high - low)) - 1))


def _keys() -> list[Column]:
    """Two keys for each start of a chain: its first segment, and half of the next one.

    The first segment must agree and the next may differ in one bit, so one of
    the next segment's halves agrees as well.
    """
    keys = []
    for i in range(SEGMENTS):
        j = (i + 1) % SEGMENTS
        middle = (EDGES[j] + EDGES[j + 1]) // 2
        for half, (low, high) in enumerate(((EDGES[j], middle), (middle, EDGES[j + 1]))):
            first = _segment(F.col("fp"), EDGES[i], EDGES[i + 1])
            keys.append(F.lit((2 * i + half) << 32) + F.shiftleft(first, 16) + _segment(F.col("fp"), low, high))
    return keys


def chain_masks() -> np.ndarray:
    """[start, length - 1]: the bits that a chain of segments covers."""
    one = [sum(1 << b for b in range(EDGES[i], EDGES[i + 1])) for i in range(SEGMENTS)]
    return np.array([[sum(one[(i + k) % SEGMENTS] for k in range(n + 1)) for n in range(SEGMENTS)]
                     for i in range(SEGMENTS)], np.uint64)


def within(differences: np.ndarray, start: np.ndarray, max_bits: int, masks: np.ndarray) -> np.ndarray:
    """Indexes of the differences whose every chain from ``start`` keeps to its share of max_bits."""
    left = np.arange(len(differences))
    for n in range(SEGMENTS):
        ones = np.bitwise_count(differences[left] & masks[start[left], n])
        left = left[ones <= max_bits * (n + 1) // SEGMENTS]
    return left


def group_links(key: np.ndarray, fp: np.ndarray, doc: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints under each key; the rows are sorted by key.

    In a large group each linked fingerprint leaves the search when it is first
    reached, so a group of near copies costs a pass, not all its pairs.
    """
    masks, start = chain_masks(), (key >> 33).astype(np.int64)
    edge = np.flatnonzero(np.diff(key)) + 1
    begin, end = np.r_[0, edge], np.r_[edge, len(key)]
    size = np.repeat(end - begin, end - begin)
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for step in range(1, SMALL_GROUP):
        at = np.flatnonzero((key[:-step] == key[step:]) & (size[:-step] <= SMALL_GROUP))
        at = at[within(fp[at] ^ fp[at + step], start[at], max_bits, masks)]
        a.append(doc[at])
        b.append(doc[at + step])
    for lo, hi in zip(begin[end - begin > SMALL_GROUP], end[end - begin > SMALL_GROUP]):
        rest, todo = np.arange(lo, hi), []
        while len(rest):
            if not todo:
                todo, rest = [rest[0]], rest[1:]
            at = todo.pop()
            near = within(fp[rest] ^ fp[at], start[rest], max_bits, masks)
            a.append(np.full(len(near), doc[at]))
            b.append(doc[rest[near]])
            todo.extend(rest[near])
            rest = np.delete(rest, near)
    return np.concatenate(a), np.concatenate(b)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fp, component_id): the smallest doc_id reachable over links of at most max_bits differing bits."""
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be below {SEGMENTS}")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            last = rows["key"].to_numpy() == rows["key"].iloc[-1]
            held, rows = rows[last], rows[~last]
            if len(rows):
                yield found(rows)
        if held is not None:
            yield found(held)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = group_links(rows["key"].to_numpy(), rows["fp"].to_numpy().view(np.uint64),
                           rows["doc"].to_numpy(), max_bits)
        return pd.DataFrame({"a": a, "b": b})

    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.where("doc_id is not null").groupBy("fp").agg(
        F.min("doc_id").alias("doc"), F.count("*").alias("n"))
    keyed = distinct.select("fp", "doc", F.explode(F.array(*_keys())).alias("key"))
    links = keyed.repartition("key").sortWithinPartitions("key").mapInPandas(linked, "a long, b long")
    reached = components(links).withColumnRenamed("node", "doc")
    classes = distinct.join(reached, "doc", "left").where("n > 1 or component is not null").select(
        "fp", F.coalesce("component", "doc").alias("component"))
    return left_join_hot(prints, classes, "fp", "doc_id").select(
        "doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
