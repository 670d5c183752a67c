"""Passages repeated across documents, found with a sparse suffix array.

Of all suffixes of the texts, only those at content-selected places are kept:
the minimisers among the hashes of every MATCH words in a row. Two copies of a
passage of LEAST words select the same places in it. The suffixes are sorted
over the whole cluster, equal ones by document and place, and each is compared
with its neighbour; matches are then extended to the left and right word by word.

The first copy of a passage stays. Every repeat of LEAST or more words is found;
one of MATCH words or more may be. Defined cases: null and empty texts, and rows
without an id, have no repeats; rows with the same id and text are one document,
and each gets its result; otherwise ids are taken to be unique, and of rows that
share one each gets the spans found for any; other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from cardsift.llm.common import only_table, portions, release_memory, saved

LEAST = 50
MATCH = 40
WINDOW = LEAST - MATCH + 1
WORD = re.compile(r"[^ \t-\r]+")
#: Bytes of text hashed at once, unless one text alone is longer.
BLOCK = 1 << 20
#: Texts with repeats handed on at once.
PORTION = 500
PLACE_BITS = 27
BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
CODES = np.where(SPACES, 0, np.random.default_rng(11).integers(1, 1 << 63, 256)).astype(np.uint64)


@lru_cache(2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    found = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        found.append(np.multiply.accumulate(table))
    return found[0], found[1]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def selected(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word number and hash of the next MATCH words, for each selected suffix."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = SPACES[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if len(starts) < LEAST:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    up, down = powers(1 << int(len(data)).bit_length())
    words = mixed(np.add.reduceat(CODES[data] * up[:len(data)], starts) * down[starts])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)])])
    grams = mixed((sums[MATCH:] - sums[:-MATCH]) * down[:len(words) - MATCH + 1])
    bounds = np.cumsum([1] + [len(x) + 1 for x in texts])
    text = np.searchsorted(bounds, starts, "right") - 1
    least = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size < WINDOW:  # the least of a window from the least of two shorter ones
        step = min(size, WINDOW - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    whole = text[:len(least)] == text[LEAST - 1:]
    at = np.unique(least[whole] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return text[at], at - np.searchsorted(text, text[at]), grams[at]


def suffixes(docs: DataFrame) -> DataFrame:
    """(gram, doc_id, place): hash of the next words, document and word number of each selected suffix."""
    def select_batch(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        texts = [x.encode() for x in batch["text"]]
        for some in portions([len(x) for x in texts], BLOCK):
            text, place, gram = selected(texts[some])
            yield pd.DataFrame({"gram": gram.view(np.int64), "doc_id": batch["doc_id"].to_numpy()[some][text],
                                "place": place.astype(np.int32)})

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        only_table.cache_clear()
        yield from chain.from_iterable(map(select_batch, batches))  # holds no batch when memory is released
        powers.cache_clear()
        release_memory()

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInPandas(
        select, "gram long, doc_id long, place int")


def neighbours(found: DataFrame) -> DataFrame:
    """(doc_id, place, first_doc, first_place): suffixes that match their predecessor in sorted order, and where that is.

    Ranges of the sorted suffixes go to different tasks, so one passage in very
    many documents spreads over several. Each range's ends are compared afterwards.
    """
    fields = ["gram", "doc_id", "place"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            # Repeated rows give equal suffixes, which lie side by side: only the first of them is compared.
            changed = np.any([rows[c].to_numpy()[1:] != rows[c].to_numpy()[:-1] for c in fields], axis=0)
            rows = rows.iloc[np.append(0, np.flatnonzero(changed) + 1)]
            same = rows["gram"].to_numpy()[1:] == rows["gram"].to_numpy()[:-1]
            at = np.flatnonzero(same) + 1
            hits = rows.iloc[at].assign(first_doc=rows["doc_id"].to_numpy()[at - 1], first_place=rows["place"].to_numpy()[at - 1], end=0)
            yield hits
            if last is None:
                yield rows.iloc[:1].assign(first_doc=0, first_place=0, end=1)
            last = rows.iloc[-1:]
        if last is not None:
            yield last.assign(first_doc=0, first_place=0, end=2)

    compared = saved(found.repartitionByRange(*fields).sortWithinPartitions(*fields).mapInPandas(
        compare, "gram long, doc_id long, place int, first_doc long, first_place int, end int"), "suffixes")
    order = Window.orderBy(*fields, "end")  # two rows for each range
    ends = compared.where("end > 0").select(*fields, "end", F.lag(F.struct(*fields)).over(order).alias("last"))
    joined = ends.where("end = 1 and last.gram = gram and (last.doc_id, last.place) != (doc_id, place)").select(
        "doc_id", "place", F.col("last.doc_id").alias("first_doc"), F.col("last.place").alias("first_place"))
    return compared.where("end = 0").select("doc_id", "place", "first_doc", "first_place").union(joined)


def _surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, place, before, after): the words around each match of MATCH words, as far as one may extend."""
    @F.pandas_udf("array<struct<place: int, before: array<string>, after: array<string>>>")
    def around(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        def words(text: str, at: np.ndarray) -> list[dict]:
            every = WORD.findall(text)
            return [{"place": int(p), "before": every[max(p - WINDOW, 0):p][::-1], "after": every[p + MATCH:p + MATCH + WINDOW]} for p in at]
        return pd.Series([words(t, p) for t, p in zip(texts, wanted)], dtype=object)
    wanted = places.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    texts = docs.select("doc_id", "text").where("text is not null").join(wanted, "doc_id")
    return texts.select("doc_id", F.explode(around("text", "places")).alias("x")).select("doc_id", "x.*").dropDuplicates(["doc_id", "place"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, first_docs): for each document with repeats, their first and last word numbers and where they match."""
    hits = neighbours(saved(suffixes(docs), "suffixes"))  # written first, as sorting by ranges reads them twice
    row = Window.partitionBy("doc_id").orderBy("place")
    shift = F.col("first_place") - F.col("place")
    # Matches in a row with the same shift are one; only its two ends are extended.
    chained = hits.withColumns({
        "opens": F.coalesce((F.lag("first_doc").over(row) != F.col("first_doc")) | (F.lag(shift).over(row) != shift)
                            | (F.col("place") - F.lag("place").over(row) > MATCH), F.lit(True)),
        "closes": F.coalesce((F.lead("first_doc").over(row) != F.col("first_doc")) | (F.lead(shift).over(row) != shift)
                             | (F.lead("place").over(row) - F.col("place") > MATCH), F.lit(True))})
    chained = saved(chained, "matches")
    ends = chained.where("opens or closes")
    around = saved(_surroundings(docs, ends.select("doc_id", "place").union(ends.select("first_doc", "first_place"))), "surroundings")
    other = around.select(F.col("doc_id").alias("first_doc"), F.col("place").alias("first_place"),
                          F.col("before").alias("before2"), F.col("after").alias("after2"))

    def common(a: str, b: str) -> str:  # how many leading items agree
        return f"coalesce(array_position(zip_with({a}, {b}, (x, y) -> coalesce(x = y, false)), false) - 1, -1)"
    extended = ends.join(around, ["doc_id", "place"]).join(other, ["first_doc", "first_place"])
    reach = extended.select("doc_id", "place", "first_doc", *[
        F.when(F.col(flag), F.expr(f"case when {common(a, b)} < 0 then size({a}) else {common(a, b)} end")).otherwise(0).cast("int").alias(name)
        for flag, a, b, name in (("opens", "before", "before2", "left"), ("closes", "after", "after2", "right"))])
    inner = chained.where("not opens and not closes").select("doc_id", "place", "first_doc", F.lit(0).alias("left"), F.lit(0).alias("right"))
    return reach.union(inner).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct((F.col("place") - F.col("left")).alias("s"), (F.col("place") + MATCH + F.col("right")).alias("e")))).alias("spans"),
        F.array_sort(F.collect_set("first_doc")).alias("first_docs"))


def cut(text: str | None, spans: list | None) -> tuple[str | None, list[tuple[int, int]]]:
    """The text without the words of the spans, and the characters that go, each with the white space after it."""
    if text is None or spans is None or not len(spans):
        return text, []
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    gone: list[tuple[int, int]] = []
    for s, e in sorted((starts[min(x["s"], len(starts) - 1)], starts[min(x["e"], len(starts) - 1)]) for x in spans):
        if gone and s <= gone[-1][1]:
            gone[-1] = gone[-1][0], max(e, gone[-1][1])
        else:
            gone.append((s, e))
    edges = [0, *[x for span in gone for x in span], len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), gone


def without_repeats(docs: DataFrame, how: str = "left") -> DataFrame:
    """The documents with repeated passages cut from ``text``; adds removed (character spans) and first_docs.

    how: "left" for all documents, "inner" for those with repeats alone. Columns of
    these names are replaced. Texts without repeats pass by unread.
    """
    @F.pandas_udf("text string, removed array<struct<s: int, e: int>>")
    def shortened(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            for at in range(0, len(texts), PORTION):
                found = [cut(t, s) for t, s in zip(texts[at:at + PORTION], spans[at:at + PORTION])]
                yield pd.DataFrame({"text": pd.Series([x[0] for x in found], dtype=object),
                                    "removed": pd.Series([[{"s": s, "e": e} for s, e in x[1]] for x in found], dtype=object)})
    spans = saved(repeated_spans(docs), "spans").select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"), F.col("first_docs").alias("_first"))
    docs = docs.drop("removed", "first_docs")
    same = docs["doc_id"] == F.col("_doc")
    joined = docs.join(spans, same).withColumn("_cut", shortened("text", "_spans"))
    changed = joined.select(*[F.col("_cut.text").alias("text") if c == "text" else F.col(c) for c in docs.columns],
                            F.col("_cut.removed").alias("removed"), F.col("_first").alias("first_docs"))
    if how == "inner":
        return changed
    return changed.unionByName(docs.join(spans, same, "left_anti"), allowMissingColumns=True)
