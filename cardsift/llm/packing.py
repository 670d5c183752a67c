"""Packing of tokenized documents into training sequences of fixed length.

Only lengths matter for packing, and there are at most as many different
lengths as a sequence has tokens. So the plan is made over the histogram of
lengths: each pattern of lengths is repeated as often as the histogram allows,
and the pieces of each length then take their places by rank. Plan and memory
stay the same size for any number of documents.

Defined cases: a null or empty text is the end mark alone; an empty table gives
an empty result; repeated rows are packed each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cardsift.llm.common import only_table, portions, release_memory, saved

LENGTH = 4096
END = 1
#: Parts of words whose ids a worker remembers during a task; beyond it the memory starts anew.
REMEMBERED = 500_000
#: Characters of text tokenized at once, unless one text alone is longer.
BLOCK = 1 << 20
#: A word that begins with Latin letters (but \u0130, whose lower case is no letter alone), up to its end or another ASCII character.
PLAIN = "^(?P<letters>[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f]+)(?P<rest>[!-@[-`{-~].*)?$"
NOTHING = pa.scalar(b"", pa.large_binary())


class WordIds:
    """Token ids of texts, as little-endian 32-bit numbers, remembered by parts of words.

    For byte-level tokenizers that ignore case, drop white space and keep
    letters apart from punctuation. Each different word is looked up once for
    many texts. Letters need only the merges, and pass them together.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {}

    def _merged(self, words: list[str]) -> list[bytes]:
        """Ids of words of lower-case letters."""
        found = self.merges.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = (4 * np.bincount(found.word_ids, minlength=len(words)).cumsum()).tolist()
        return [ids[start:end] for start, end in zip([0] + ends, ends)]

    def _encoded(self, words: list[str]) -> list[bytes]:
        """Ids of any words."""
        return [np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes() for word in words]

    def _ids(self, parts: pa.Array, learn: Callable[[list[str]], list[bytes]]) -> pa.Array:
        coded = parts.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [part for part in different if part not in self.known]:
            self.known.update(zip(new, learn(new)))
        return pa.array(map(self.known.__getitem__, different), pa.large_binary()).take(coded.indices)

    def __call__(self, texts: Iterable[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known[""] = b""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        parts = pc.extract_regex(words.dictionary, PLAIN)  # null for other words, which are all rest
        letters = pc.utf8_lower(pc.fill_null(pc.struct_field(parts, 0), ""))
        rest = pc.coalesce(pc.struct_field(parts, 1), words.dictionary)
        ids = pc.binary_join_element_wise(self._ids(letters, self._merged), self._ids(rest, self._encoded), NOTHING)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), NOTHING).to_pylist()


def pieces(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids and the end mark, cut only where over ``length``."""
    schema = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "ids": pa.binary()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = only_table(WordIds, tokenizer_file)

        def cut_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            docs, texts = batch.columns
            for some in portions(pc.utf8_length(texts).to_numpy(), BLOCK):
                rows = [(doc, k, k * length, ids[4 * k * length:4 * (k + 1) * length])
                        for doc, found in zip(docs[some].to_pylist(), word_ids(texts[some].to_pylist()))
                        for ids in [found + np.uint32(END).tobytes()] for k in range(-(-len(ids) // (4 * length)))]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), schema.types)], schema=schema)

        yield from chain.from_iterable(map(cut_batch, batches))  # holds no batch when memory is released
        word_ids.known.clear()
        release_memory()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut_docs = texts.mapInArrow(cut, "doc_id long, piece int, start long, ids binary")
    return cut_docs.withColumn("length", (F.length("ids") / 4).cast("long"))


def plan(counts: np.ndarray, length: int) -> list[tuple[list[int], int]]:
    """Patterns of piece lengths and how often each is used, by best-two-fit.

    counts[n] pieces have length n. A sequence is filled with the longest piece
    that fits, again and again. Then its shortest piece gives way to two
    unpacked ones if these fill the larger gap more tightly.
    """
    left, patterns = counts.copy(), []
    lengths = np.arange(length + 1)
    fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))  # longest piece left that is no longer than this
    while fits[length]:
        pattern, gap = [], length
        taken = np.zeros_like(left)
        while gap and (size := int(fits[gap])):
            while size and left[size] <= taken[size]:
                size = int(fits[size - 1])
            if not size:
                break
            pattern.append(size)
            taken[size] += 1
            gap -= size
        if gap and len(pattern) > 1:
            shortest = pattern[-1]
            room = gap + shortest
            free = np.where(left > taken, lengths, 0)[:room]
            other = np.maximum.accumulate(free)
            pair = free[1:] + other[room - 1:0:-1]
            pair[(free[1:] == 0) | (other[room - 1:0:-1] == 0)] = 0
            same = free[1:] == other[room - 1:0:-1]
            pair[same & (left[free[1:]] < taken[free[1:]] + 2)] = 0
            if len(pair) and pair.max() > shortest:
                a = int(pair.argmax()) + 1
                pattern[-1:] = sorted((a, int(pair[a - 1]) - a), reverse=True)
        used = np.bincount(pattern, minlength=length + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= times * used
        patterns.append((pattern, times))
        fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))
    return patterns


def packed(parts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces that have a column ``length`` from 1 to ``length``.

    Rows are numbered within each length by (input part, row), from counts for
    each part, so no task sees all pieces of a common length.
    """
    placed = saved(parts.withColumn("_row", F.monotonically_increasing_id()), "pieces").withColumn(
        "_part", F.shiftright("_row", 33))
    per_part = saved(placed.groupBy("length", "_part").agg(F.count("*").alias("_n")), "lengths")
    counts = np.zeros(length + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect():  # a row for each length
        counts[row["length"]] = row["n"]
    # Of each length, the pieces ranked from low on go to these places.
    places, sequence, used = [], 0, np.zeros(length + 1, np.int64)
    for pattern, times in plan(counts, length):
        offset = 0
        for size in sorted(set(pattern), reverse=True):
            many = pattern.count(size)
            places.append((size << 44 | int(used[size]), many, sequence, offset))
            used[size] += times * many
            offset += size * many
        sequence += times
    low, many, first, base = np.array(sorted(places), np.int64).reshape(-1, 4).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = size.to_numpy() << 44 | rank.to_numpy()
        at = np.searchsorted(low, key, "right") - 1
        turn, slot = np.divmod(key - low[at], many[at])
        return pd.DataFrame({"sequence_id": first[at] + turn, "offset": base[at] + slot * size.to_numpy()})

    before = Window.partitionBy("length").orderBy("_part")
    earlier = per_part.select("length", "_part", (F.sum("_n").over(before) - F.col("_n")).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("_row")
    ranked = placed.withColumn("_rank", F.row_number().over(within) - 1).join(earlier, ["length", "_part"])
    return ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before"))).select(
        *parts.columns, "_place.sequence_id", "_place.offset")
