"""N-best segmentations of texts into the pieces of a SentencePiece vocabulary.

No piece crosses the start of a word, so the lattice of a text is a chain of
word lattices. A forward Viterbi pass scores every position; the search then
runs backward from the end by A*, where the forward scores are the exact cost of
what is left, so it expands nothing but parts of the best segmentations.

Defined cases: a null or empty text has one segmentation, without pieces; fewer
than n are returned where fewer exist; among equal scores any may come first;
other columns pass through; repeated rows get equal results.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from cardsift.llm.common import only_table, portions

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Words, and parts of words, whose segmentations a worker remembers; beyond it the memory starts anew.
REMEMBERED = 250_000
#: Ids that a worker gathers before it hands them on; they take several times the room of the texts.
HELD_BYTES = 8_000_000
#: Characters of text whose new words are segmented together, unless one text alone is longer.
BLOCK = 1 << 21
#: Parts of words segmented together, and the longest of them; longer ones go alone.
TOGETHER = 50_000
SHORT = 32


class Pieces:
    """A vocabulary with scores, and searches over the lattice of its pieces.

    A vocabulary of merges has ranks in place of likelihoods; by Zipf's law the
    score of a piece is then the negative logarithm of its rank.
    """

    def __init__(self, file: str):
        model = SentencePieceProcessor(model_file=file)
        size = model.vocab_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        raw = [model.get_score(i) for i in range(size)]
        ranks = all(raw[i] == int(raw[i]) for i in normal)
        self.score = [-math.log(2 - x) if ranks else x for x in raw]
        self.ids = {self.pieces[i]: i for i in normal}
        self.longest = max(map(len, self.ids))
        self.byte_score = min(self.score[i] for i in normal) - 1.0
        #: Beginnings of pieces: the piece's id, or -1 for a beginning that is no piece itself.
        self.begun = {piece[:k]: -1 for piece in self.ids for k in range(1, len(piece))} | self.ids
        self.joined = np.array(sorted({ord(a) << 21 | ord(b) for piece in self.ids for a, b in pairwise(piece)}))
        self.letters = {piece for piece in self.ids if len(piece) == 1}
        #: Pieces of each length, with their ids and, last, one that stands for no piece.
        self.by_length = []
        for size in range(self.longest + 1):
            pieces = [piece for piece in self.ids if len(piece) == size]
            ids = [self.ids[piece] for piece in pieces]
            self.by_length.append((pa.array(pieces, pa.string()), np.array(ids + [0], "<u4"), np.array([self.score[i] for i in ids] + [-math.inf])))
        self.known: dict[str, tuple[float, float, bytes]] = {}
        self.parts: dict[str, tuple[float, float, bytes]] = {}

    def edges(self, word: str, end: int) -> list[tuple[int, float, tuple[int, ...]]]:
        """Pieces that end here: (start, score, ids); a character without a piece of its own is spelled in bytes."""
        found = [(start, self.score[i], (i,)) for start in range(max(0, end - self.longest), end)
                 if (i := self.ids.get(word[start:end])) is not None]
        if word[end - 1] not in self.ids:
            spelled = tuple(self.bytes[b] for b in word[end - 1].encode())
            found.append((end - 1, self.byte_score * len(spelled), spelled))
        return found

    def forward(self, word: str) -> tuple[list[float], list[tuple[int, tuple[int, ...]]], float]:
        """Viterbi scores by position, the best piece that ends at each, and the second-best score of the whole word."""
        size, begun, scores = len(word), self.begun, self.score
        best, second, back = [-math.inf] * (size + 1), [-math.inf] * (size + 1), [(0, ())] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            here, other = best[start], second[start]
            for end in range(start + 1, size + 1):
                i = begun.get(word[start:end])
                if i is None:
                    break
                if i >= 0:
                    score = here + scores[i]
                    if score > best[end]:
                        second[end] = max(best[end], other + scores[i])
                        best[end], back[end] = score, (start, (i,))
                    elif score > second[end]:
                        second[end] = score
            if word[start] not in self.ids:
                _, score, spelled = self.edges(word, start + 1)[-1]
                if here + score > best[start + 1]:
                    second[start + 1] = max(best[start + 1], other + score)
                    best[start + 1], back[start + 1] = here + score, (start, spelled)
                else:
                    second[start + 1] = max(second[start + 1], here + score)
        return best, back, second[-1]

    def part(self, word: str) -> tuple[float, float, bytes]:
        """Best score, what the second-best segmentation costs more, and the best one's ids."""
        best, back, second = self.forward(word)
        ids, end = [], len(word)
        while end:
            end, piece = back[end]
            ids.append(piece)
        return best[-1], best[-1] - second, np.array([i for piece in reversed(ids) for i in piece], "<u4").tobytes()

    def short_parts(self, parts: list[str]) -> Iterator[tuple[float, float, bytes]]:
        """What ``part`` gives for each of many parts, longest first, whose characters are all pieces."""
        texts, sizes = pa.array(parts, pa.string()), np.array([len(part) for part in parts])
        shape = sizes[0] + 1, len(parts)
        best, second = np.full(shape, -math.inf), np.full(shape, -math.inf)
        best[0] = 0.0
        back, piece = np.zeros(shape, np.int8), np.zeros(shape, "<u4")
        for end in range(1, shape[0]):
            n = int(np.count_nonzero(sizes >= end))
            top, other = best[end, :n], second[end, :n]
            for start in range(max(0, end - self.longest), end):
                pieces, ids, scores = self.by_length[end - start]
                found = pc.index_in(pc.utf8_slice_codeunits(texts[:n], start, end), pieces)
                at = pc.fill_null(found, len(pieces)).to_numpy()
                score = best[start, :n] + scores[at]
                better = score > top
                back[end, :n][better], piece[end, :n][better] = start, ids[at[better]]
                np.maximum(other, np.maximum(np.minimum(top, score), second[start, :n] + scores[at]), out=other)
                np.maximum(top, score, out=top)
        row, end = np.arange(len(parts)), sizes
        total, more = best[end, row], best[end, row] - second[end, row]
        ids, used = np.zeros(shape[::-1], "<u4"), np.zeros(len(parts), np.int64)
        while len(row):
            used[row] += 1
            ids[row, -used[row]] = piece[end, row]
            end = back[end, row]
            row, end = row[end > 0], end[end > 0]
        data, ends = ids.tobytes(), 4 * shape[0] * np.arange(1, len(parts) + 1)
        for score, cost, first, last in zip(total.tolist(), more.tolist(), (ends - 4 * used).tolist(), ends.tolist()):
            yield score, cost, data[first:last]

    def learn(self, words: list[str]) -> None:
        """Remember what ``part`` gives for words, each cut first where no piece holds the two characters side by side."""
        if not words:
            return
        text, ends = "".join(words), np.cumsum([len(word) for word in words])
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        pairs = codes[:-1] << 21 | codes[1:]
        apart = self.joined[np.searchsorted(self.joined[:-1], pairs)] != pairs
        apart[ends[:-1] - 1] = True
        cuts = np.append(np.flatnonzero(apart) + 1, len(text))
        parts = [text[start:end] for start, end in pairwise([0, *cuts.tolist()])]
        known = self.parts
        if len(known) > 2 * REMEMBERED:
            known.clear()
        new = sorted(set(parts).difference(known), key=len, reverse=True)
        short = [part for part in new if len(part) <= SHORT and self.letters.issuperset(part)]
        for at in range(0, len(short), TOGETHER):
            known.update(zip(some := short[at:at + TOGETHER], self.short_parts(some)))
        for part in set(new).difference(short):
            known[part] = self.part(part)
        found = [known[part] for part in parts]
        for word, (start, end) in zip(words, pairwise([0, *(np.searchsorted(cuts, ends) + 1).tolist()])):
            if end == start + 1:
                self.known[word] = found[start]
            else:
                scores, costs, ids = zip(*found[start:end])
                self.known[word] = sum(scores), min(costs), b"".join(ids)

    def nbest(self, words: list[str], n: int) -> list[tuple[float, list[bytes]]]:
        """The n best segmentations of a chain of words, by backward A* over their joint lattice."""
        scores = [self.forward(w)[0] for w in words]
        before = np.concatenate([[0.0], np.cumsum([s[-1] for s in scores])]).tolist()
        start = (len(words) - 1, len(words[-1])) if words else (-1, 0)
        # An entry: minus the total score, a number that settles ties, the score so far, place, and pieces from there on.
        heap, found, tie = [(-before[-1], 0, 0.0, start, None)], [], 0
        while heap and len(found) < n:
            _, _, done, (at, end), path = heapq.heappop(heap)
            if at < 0:
                parts: list[list[int]] = [[] for _ in words]
                while path:
                    (k, ids), path = path
                    parts[k].extend(ids)
                found.append((done, [np.array(x, "<u4").tobytes() for x in parts]))
                continue
            for begin, score, ids in self.edges(words[at], end):
                tie += 1
                place = (at, begin) if begin else (at - 1, len(words[at - 1]) if at else 0)
                heapq.heappush(heap, (-(before[at] + scores[at][begin] + score + done), tie, done + score, place, ((at, ids), path)))
        return found

    def segment(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """The n best segmentations of a text: total score and ids."""
        return next(self.segment_all([text], n))

    def segment_all(self, texts: list[str], n: int) -> Iterator[list[tuple[float, bytes]]]:
        """The n best segmentations of each text; words not met before are segmented together."""
        lines = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        words = pa.array(list(chain.from_iterable(lines)), pa.large_string()).dictionary_encode()
        different = words.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([word for word in different if word not in self.known])
        entries = [self.known[word] for word in different]
        at = words.indices.to_numpy()
        scores, costs = np.array([x[0] for x in entries])[at], np.array([x[1] for x in entries])[at]
        places = np.concatenate([[0], np.cumsum(np.array([len(x[2]) for x in entries], np.int64)[at])])
        taken = pa.array([x[2] for x in entries], pa.large_binary()).take(words.indices)
        ids = memoryview(taken.buffers()[2] or b"")  # one after another
        ends = np.cumsum([len(line) for line in lines]).tolist()
        return (self.line(line, scores[start:end], costs[start:end], places[start:end + 1], ids, n)
                for line, start, end in zip(lines, [0, *ends], ends))

    def line(self, words: list[str], scores: np.ndarray, costs: np.ndarray, places: np.ndarray, ids: memoryview,
             n: int) -> list[tuple[float, bytes]]:
        """The n best segmentations of a text, from the best one of each word and its place in ``ids``.

        A segmentation among the best n differs from the best one only in the
        n - 1 words whose second choice costs least; the search leaves the others.
        """
        free = sorted(np.argsort(costs, kind="stable")[:n - 1].tolist())
        fixed = math.fsum(scores.tolist()) - math.fsum([scores[i] for i in free])
        bounds = [places[0], *(place for i in free for place in places[i:i + 2]), places[-1]]
        kept = [ids[start:end] for start, end in zip(bounds[::2], bounds[1::2])]  # before, between and after the free words
        return [(fixed + score, b"".join(chain.from_iterable(zip(kept, [*found, b""]))))
                for score, found in self.nbest([words[i] for i in free], n)]

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation."""
        spelled = {i: bytes([b]) for b, i in self.bytes.items()}
        data = b"".join(spelled.get(i) or self.pieces[i].encode() for i in np.frombuffer(ids, "<u4").tolist())
        return data.decode().replace(SPACE, " ")[1:]


def segmented(docs: DataFrame, model_file: str, n: int = 4) -> DataFrame:
    """Add ``segmentations``: the n best, each with score and ids (little-endian 32-bit numbers), best first."""
    @F.pandas_udf("array<struct<score: double, ids: binary>>")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = only_table(Pieces, model_file)
        for batch in batches:
            done, size = [], 0
            texts = [text or "" for text in batch]
            for found in chain.from_iterable(pieces.segment_all(texts[some], n) for some in portions([len(x) for x in texts], BLOCK)):
                done.append([{"score": score, "ids": ids} for score, ids in found])
                size += sum(len(ids) for _, ids in found)
                if size > HELD_BYTES:
                    yield pd.Series(done, dtype=object)
                    done, size = [], 0
            yield pd.Series(done, dtype=object)
    return docs.withColumn("segmentations", best("text"))


def decoded(rows: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the text of the segmentation in column ``ids``; null stays null."""
    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = only_table(Pieces, model_file)
        for batch in batches:
            yield pd.Series([None if x is None else pieces.decode(x) for x in batch], dtype=object)
    return rows.withColumn("decoded", text(ids))
