"""Token counts, spelling variants and the tree of shared beginnings against brute force, on rows made up for the test."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsift.llm import jobs, prefix_tree, spelling, token_counts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def with_clashes(rows):
    """The rows with more columns, whose names the operators use themselves."""
    return rows.withColumns({name: F.lit("x") for name in ("key", "n", "kind", "word", "words", "n_tokens", "parent")})


def random_texts(n):
    draw = random.Random(5)
    letters = "aaab  \n\t'stllé中\x85\xa0​\x1c12!?🙂ſ $.,"
    return [None, "", " ", "a" * 999, "<|endoftext|>", "x <|endoftext|> y<|endoftext|><|endoftext|>"] + [
        "".join(draw.choices(letters, k=draw.randint(0, 80))) for _ in range(n)]


@needs_tokenizers
def test_token_counts_equal_the_tokenizer(spark):
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    encode = Tokenizer.from_file(file).encode
    texts = random_texts(2000)
    rows = with_clashes(spark.createDataFrame([*enumerate(texts), (0, texts[-1])], "doc_id long, text string"))
    got = sorted(tuple(r) for r in token_counts.token_counts(rows, file).collect())
    want = [(i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for i, t in [*enumerate(texts), (0, texts[-1])]]
    assert got == sorted(want)
    assert token_counts.token_counts(rows.limit(0), file).count() == 0


@needs_tokenizers
def test_long_texts_are_counted_in_stretches(monkeypatch):
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    monkeypatch.setattr(token_counts, "BLOCK", 50)
    text = " ".join(x or "" for x in random_texts(500))
    assert token_counts.TokenCounter(file).count([text]).tolist() == [len(Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids)]


@needs_tokenizers
def test_token_count_job_compares_with_the_context(spark, scratch_dir):
    spark.createDataFrame([(1, "one two"), (2, "a b " * 300), (3, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = jobs.document_token_counts(spark, scratch_dir)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert {r.doc_id: (r.n_bytes, r.over_limit) for r in got.collect()} == {1: (7, False), 2: (1200, True), 3: (0, False)}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def variants(texts, min_letters, min_count):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    close = {w: sorted((x for x in counts if near(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: x[0] for w, x in close.items() if x and counts[x[0]] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(close[w]), counts.get(form.get(w))) for w, n in counts.items()}


def random_words(n):
    draw = random.Random(3)
    words = ["".join(draw.choices("abÉé×z", k=draw.randint(3, 7))) for _ in range(60)]
    texts = [" ".join(draw.choices(words, k=40)) for _ in range(n)]
    # A chain of forms: each five times as frequent as the one before.
    return texts + [None, "", "--", "Abcdef " * 125, "abcdeg " * 25, "abcdhg\n" * 5, "abchg " * 1, "q" * 5000]


@pytest.mark.parametrize("chunk", [16384, 5])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(spelling, "CHUNK", chunk)
    texts = random_words(30)
    rows = with_clashes(spark.createDataFrame([(t,) for t in texts], "text string"))
    got = spelling.variants(rows, 5, 1)
    assert {tuple(r) for r in got.collect()} == variants(texts, 5, 1)
    assert got.where("word = 'abchg'").first()["root"] == "abcdef"


def test_words_of_long_texts_are_not_cut(spark, monkeypatch):
    rows = spark.createDataFrame([("abcdef ghijkl " * 9,)], "text string")
    monkeypatch.setattr(spelling, "BLOCK", 10)
    assert {tuple(r) for r in spelling.word_counts(rows).collect()} == {("abcdef", 9), ("ghijkl", 9)}


def test_no_words_have_no_variants(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def tree(conversations):
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for k in range(len(turns) + 1):
            members[turns[:k]].append(conv)
            if k:
                below[turns[:k - 1]].add(turns[:k])
    rows, leaves, spared = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        found = members[node]
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        spared[node] = (len(found) - 1) * len(node[-1][1].split() if node else ()) + sum(spared[x] for x in below[node])
        ends = ",".join(str(c) for c in found if conversations[c] == node)
        rows.add((found[0], len(node), members[node[:-1]][0] if node else None, len(found), len(below[node]), leaves[node], spared[node],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_shared_beginnings_equal_brute_force(spark, batch):
    draw = random.Random(7)
    # Made-up turns; every third conversation is the same one, and one has no turn.
    conversations = {c: tuple((draw.choice(["user", ""]), draw.choice(["", "a b", "c"])) for _ in range(draw.randint(0, 6))) for c in range(150)}
    conversations.update({c: (("user", "a b"), ("", "c c c")) for c in range(0, 150, 3)})
    rows = spark.createDataFrame(list(conversations.items()), "conv_id long, turns array<struct<role: string, text: string>>")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = [tuple(r) for r in prefix_tree.prefix_tree(with_clashes(rows)).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == len(set(got)) and set(got) == tree(conversations)
    assert prefix_tree.prefix_tree(rows.limit(0)).count() == 0


def test_turns_come_in_order(spark):
    rows = [(1, 2, "b", "z"), (1, None, None, None), (1, 1, "b", "y"), (1, 1, "a", "x"), (1, 1, "a", "x"), (None, 1, "a", "x")]
    for shuffled in itertools.islice(itertools.permutations(rows), 0, 720, 300):
        got = prefix_tree.in_order(spark.createDataFrame(list(shuffled), "conv_id long, turn long, role string, text string")).collect()
        assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("", ""), ("a", "x"), ("a", "x"), ("b", "y"), ("b", "z")])]
