"""Groups of words that are spelled almost alike.

Every word is a vector of letter counts. One edit changes at most two counts by
one, so words that are one edit apart have a squared distance of at most two, and
equal or adjacent lengths. The distances between two blocks of words come from one
matrix product; only the few pairs within reach are then compared letter by letter.

Defined cases: null and empty texts have no words; repeated rows count each; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cardsift.llm.common import saved

WORD = re.compile("[A-Za-z\u00c0-\u00ff]+")
#: Distinct words that a task gathers before it hands their counts on.
GATHERED = 100_000
#: Characters of a long text searched at once.
BLOCK = 1 << 20
#: Counts are kept for letter codes modulo this; letters that share one only bring words closer.
FOLDED = 32
#: Classes of letters, by the bits of their codes; one edit changes how many letters a class has by one at most.
CLASSES = (np.arange(FOLDED)[:, None] >> np.arange(3) & 1).astype(np.float32)
#: Words of one length that a task compares with as many others; longer words count for more.
CHUNK = 16384
#: Words multiplied with a whole chunk at once.
STRIPE = 512


def word_counts(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): words of the texts in lower case, and how often they occur."""
    def stretches(text: str) -> Iterator[str]:
        at = 0
        while len(text) - at > BLOCK:
            end = at + BLOCK
            while end < len(text) and WORD.match(text, end):
                end += 1
            yield text[at:end]
            at = end
        yield text[at:]

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for part in stretches(text.encode().lower().decode()):  # lower-cases A to Z alone
                    found.update(WORD.findall(part))
                if len(found) > GATHERED:
                    yield handed_on(found)
                    found.clear()
        yield handed_on(found)

    def handed_on(found: Counter[str]) -> pd.DataFrame:
        long = [(word, n) for word, n in found.items() if len(word) >= min_letters]
        return pd.DataFrame({"word": pd.Series([x[0] for x in long], dtype=object), "n": pd.Series([x[1] for x in long], dtype="int64")})

    parts = docs.where("text is not null").select("text").mapInPandas(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(codes)), codes.shape[1])
    cells = rows * FOLDED + codes.ravel() % FOLDED
    return np.bincount(cells, minlength=len(codes) * FOLDED).reshape(-1, FOLDED).astype(np.float32)


def by_kind(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct numbers of letters by class, and the words that have each."""
    kinds, place, sizes = np.unique(counts @ CLASSES, axis=0, return_inverse=True, return_counts=True)
    return kinds, np.split(np.argsort(place, kind="stable"), np.cumsum(sizes)[:-1])


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of a turns into that of b by one edit; b is as long as a, or one longer."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(1) == 1
    before = np.logical_and.accumulate(a == b[:, :size], axis=1).sum(1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= size


def near_pairs(first: list[str], second: list[str] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs that are one edit apart, of two blocks of words or, each once, within one.

    The words of a block have one length; those of the second are as long, or one longer.
    """
    a = letters(first)
    b = a if second is None else letters(second)
    counts_a, counts_b = letter_counts(a), letter_counts(b)
    # With the squared lengths as two more columns, the product itself is the squared distance.
    left = np.c_[counts_a, (counts_a ** 2).sum(1), np.ones(len(a), np.float32)]
    right = np.c_[-2 * counts_b, np.ones(len(b), np.float32), (counts_b ** 2).sum(1)]
    kinds_a, rows_a = by_kind(counts_a)
    kinds_b, rows_b = by_kind(counts_b)
    found = [np.empty((2, 0), np.int64)]
    for kind, rows in zip(kinds_a, rows_a):
        columns = [rows_b[k] for k in np.flatnonzero((np.abs(kinds_b - kind) <= 1).all(1))]
        if not columns:
            continue
        columns = np.concatenate(columns)
        other = right[columns].T
        for at in range(0, len(rows), STRIPE):
            i, j = np.divmod(np.flatnonzero(left[rows[at:at + STRIPE]] @ other <= 2), len(columns))
            i, j = rows[i + at], columns[j]
            if second is None:
                i, j = i[i < j], j[i < j]
            step = max(1, BLOCK // a.shape[1])
            for low in range(0, len(i), step):
                p, q = i[low:low + step], j[low:low + step]
                same = one_edit(a[p], b[q])
                found.append(np.stack([p[same], q[same]]))
    return tuple(np.concatenate(found, axis=1))


def _compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For each word with near words in this group: how many, and the most frequent one."""
    low, high, a, b = key
    rows = rows.sort_values("side", ignore_index=True)
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    split = int((rows["side"] == 0).sum())
    if (low, a) == (high, b):
        i, j = near_pairs(list(words))
    elif 0 < split < len(rows):
        i, j = near_pairs(list(words[:split]), list(words[split:]))
        j = j + split
    else:
        i = j = np.empty(0, np.int64)
    order = np.argsort(words, kind="stable")  # Python compares strings by code points
    order = order[np.argsort(-n[order], kind="stable")]
    rank = np.empty(len(rows), np.int64)
    rank[order] = np.arange(len(rows))
    ends, others = np.r_[i, j], np.r_[j, i]
    near = np.bincount(ends, minlength=len(rows))
    best = np.full(len(rows), len(rows))
    np.minimum.at(best, ends, rank[others])
    at = np.flatnonzero(near)
    chosen = order[best[at]]
    return pd.DataFrame({"word": words[at], "n_near": near[at], "best_n": n[chosen], "best": words[chosen]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best): words one edit from others, how many, and the most frequent of these.

    words: distinct words and their counts n. Words of a length are dealt over
    chunks, and each pair of chunks of equal or adjacent lengths is one group, so
    no group grows with the vocabulary.
    """
    sized = words.withColumn("size", F.length("word"))
    share = F.ceil(F.count("*") * F.greatest(F.col("size"), F.lit(FOLDED)) / (CHUNK * FOLDED)).cast("int")
    chunks = saved(sized.groupBy("size").agg(share.alias("chunks")), "lengths")
    shorter = chunks.select((F.col("size") + 1).alias("size"), F.col("chunks").alias("shorter"))
    longer = chunks.select((F.col("size") - 1).alias("size"), F.col("chunks").alias("longer"))
    chunks = chunks.join(shorter, "size", "left").join(longer, "size", "left")
    dealt = sized.join(chunks, "size").withColumn("own", F.pmod(F.xxhash64("word"), "chunks").cast("int"))
    groups = dealt.select("word", "n", F.explode(F.expr("""concat(
        transform(sequence(0, chunks - 1), x -> struct(
            size as low, size as high, least(own, x) as a, greatest(own, x) as b, int(own > x) as side)),
        if(longer is null, array(), transform(sequence(0, longer - 1), x -> struct(
            size as low, size + 1 as high, own as a, x as b, 0 as side))),
        if(shorter is null, array(), transform(sequence(0, shorter - 1), x -> struct(
            size - 1 as low, size as high, x as a, own as b, 1 as side))))""")).alias("x")).select("word", "n", "x.*")
    parts = groups.groupBy("low", "high", "a", "b").applyInPandas(
        _compared, "word string, n_near long, best_n long, best string")
    best = F.struct((-F.col("best_n")).alias("less"), "best")
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("x")).select(
        "word", "n_near", (-F.col("x.less")).alias("best_n"), "x.best")


def variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n): each word of the texts and the spelling it is a variant of.

    form: the most frequent word one edit away, if it is at least ``times`` as
    frequent. root: the last word reached from form to form, or the word itself.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent")
    words = saved(word_counts(docs, min_letters, min_count), "words")
    found = words.join(near_words(words), "word", "left").withColumn("is_form", F.col("best_n") >= times * F.col("n"))
    found = saved(found.select("word", F.when(F.col("is_form"), F.col("best")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(F.col("is_form"), F.col("best_n")).alias("form_n")), "forms")
    # Each step doubles how far a word looks; counts grow by ``times`` with every form, so few steps do.
    steps = saved(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        steps = joined.select("word", "root")
        if joined.where("next is not null").isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
