"""Token counts of whole texts under a byte-level merge vocabulary.

A text is cut where no token can cross, and each distinct part is counted once
per worker. The parts not seen before are merged together: their bytes lie in one
ragged array, and every round joins the lowest-ranked pair of each sequence, in
all of them at once, until no sequence has a pair left to join.

Defined cases: a null or empty text has no tokens; special tokens written out in
a text count as one token each; repeated rows get equal counts; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from cardsift.llm.common import only_table

#: The characters with the Unicode property White_Space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
#: Parts of a text: letters with the space before them, other characters up to white space, or white space up to the last.
PART = re.compile(f" ?[{LETTERS}]++(?=[{SPACE}!-@[-`{{-~]|\\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A place to cut a very long text: no token crosses the start of a space between two words.
BETWEEN = re.compile(f"(?<=[^{SPACE}])(?= [^{SPACE}])")
#: Characters of text taken apart at once.
BLOCK = 1 << 20
#: Parts whose counts a worker remembers; beyond it the memory starts anew.
REMEMBERED = 1_000_000
NONE = np.iinfo(np.int64).max


class Merges:
    """The merges of a byte-level vocabulary, applied to many byte sequences at once."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as source:
            described = json.load(source)
        added = described["added_tokens"]
        if described["normalizer"] or described["pre_tokenizer"]["type"] != "ByteLevel" or any(
                x["single_word"] or x["lstrip"] or x["rstrip"] for x in added):
            raise ValueError(f"{file} is not a plain byte-level vocabulary")
        self.split = Tokenizer.from_file(file).pre_tokenizer.pre_tokenize_str
        longest_first = sorted((x["content"] for x in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        ids = described["model"]["vocab"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in described["model"]["merges"]]
        self.size = max(ids.values()) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        letters = {x: i for x, i in ids.items() if len(x) == 1}
        self.letters = np.zeros(max(map(ord, letters)) + 1, np.int64)
        self.letters[[ord(x) for x in letters]] = list(letters.values())
        #: Whether some token holds two characters side by side; no merge ever crosses the other places.
        self.beside = np.zeros((len(self.letters),) * 2, bool)
        for token in (a + b for a, b in pairs):
            codes = list(map(ord, token))
            self.beside[codes[:-1], codes[1:]] = True

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or NONE."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NONE)

    def surviving(self, words: list[str]) -> np.ndarray:
        """How many symbols of each word, a non-empty string of byte characters, are left after all merges."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(x) for x in words])
        opens = np.r_[True, (word[1:] != word[:-1]) | ~self.beside[codes[:-1], codes[1:]]]
        symbol, sequence = self.letters[codes], np.cumsum(opens) - 1
        owner = word[opens]  # the word of each sequence
        counts = np.zeros(len(words), np.int64)
        rank = np.append(np.where(opens[1:], NONE, self.ranks(symbol[:-1], symbol[1:])), NONE)
        while len(symbol):
            start = np.flatnonzero(np.r_[True, sequence[1:] != sequence[:-1]])
            size = np.diff(np.append(start, len(symbol)))
            lowest = np.minimum.reduceat(rank, start)
            done = lowest == NONE
            np.add.at(counts, owner[sequence[start[done]]], size[done])
            alive = np.repeat(~done, size)
            symbol, sequence, rank = symbol[alive], sequence[alive], rank[alive]
            joins = rank == np.repeat(lowest[~done], size[~done])
            # Of overlapping pairs, as in "aaa", every other one is joined, from the left.
            at = np.flatnonzero(joins)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            left = np.ones(len(symbol), bool)
            left[at + 1] = False
            at -= np.arange(len(at))
            symbol, sequence, rank = symbol[left], sequence[left], rank[left]
            for changed in (at, at[at > 0] - 1):
                changed = changed[changed + 1 < len(symbol)]
                inside = sequence[changed] == sequence[changed + 1]
                rank[changed] = np.where(inside, self.ranks(symbol[changed], symbol[changed + 1]), NONE)
            if len(at) and at[-1] == len(symbol) - 1:
                rank[-1] = NONE
        return counts


class TokenCounter:
    """Counts tokens, and remembers the counts of the parts it has met."""

    def __init__(self, file: str):
        self.merges = Merges(file)
        self.known: dict[str, int] = {}

    def learn(self, parts: set[str]) -> None:
        new = list(parts)
        words = [[word for word, _ in self.merges.split(part)] for part in new]
        counts = self.merges.surviving([word for found in words for word in found])
        ends = np.cumsum([len(found) for found in words])
        totals = np.diff(np.append(0, np.cumsum(counts))[ends], prepend=0)
        self.known.update(zip(new, totals.tolist()))

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts), np.int64)
        held: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            counts[i] += sum(1 for _ in self.merges.special.finditer(text))
            for stretch in self.merges.special.split(text):
                at = 0
                while at < len(stretch):
                    cut = BETWEEN.search(stretch, at + BLOCK) if len(stretch) - at > BLOCK else None
                    end = cut.start() if cut else len(stretch)
                    held.append((i, PART.findall(stretch, at, end)))
                    size += end - at
                    at = end
                    if size >= BLOCK:
                        self._add(held, counts)
                        held, size = [], 0
        self._add(held, counts)
        return counts

    def _add(self, held: list[tuple[int, list[str]]], counts: np.ndarray) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*(parts for _, parts in held)).difference(self.known)
        if new:
            self.learn(new)
        for i, parts in held:
            counts[i] += sum(map(self.known.__getitem__, parts))


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row: the text's size in UTF-8 and its number of tokens."""
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = only_table(TokenCounter, tokenizer_file)
        for batch in batches:
            yield pd.Series(counter.count(batch.tolist()))
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("n_tokens"))
