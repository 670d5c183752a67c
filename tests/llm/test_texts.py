"""Text operators against brute force and exact round trips, on rows made up for the test."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsift.llm import jobs, main_text, nbest, packing, pii, quality, warc
from cardsift.llm.common import only_table
from cardsift.sources.workspace import fresh_dir

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
TEXTS = [None, "", " \n\t ", "one two three one two three", "a\nb\na\n\n\na", "#x $y & é😀 z", "w " * 200, "x" * 5000,
         "The quick brown fox, it's 12.5% faster. ÉÀ", "line one\nline one\nother"]


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_equal_brute_force(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = quality.text_statistics(rows).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: statistics(t) for i, t in enumerate(TEXTS)}


def test_quality_rejects_outliers_and_keeps_ordinary_texts(spark):
    rng = np.random.default_rng(1)
    word = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    rows = [(i, " ".join(word(int(rng.integers(2, 9))) for _ in range(120)), "en", None) for i in range(120)]
    rows += [(200, " ".join(word(5) + "$$$" for _ in range(120)), "en", None), (201, None, None, "s"), (202, "too short", "en", None)]
    got = {r.doc_id: r.kept for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, kept in got.items() if not kept] == [200, 201, 202]


def test_quality_judges_rare_sources_by_their_language_or_all_texts(spark):
    rng = np.random.default_rng(1)
    text = lambda end="": " ".join("".join(rng.choice(list("abcdefgh"), int(rng.integers(2, 9)))) + end for _ in range(120))
    rows = [(i, text(), "en", f"s{i % 6}") for i in range(120)]
    rows += [(200, text("$$$"), "en", "s1"), (201, text(), "en", "rare"), (202, text("$$$"), "fr", None), (203, text(), None, "s1"), (204, text("$$$"), None, None)]
    got = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("not kept").collect()
    assert sorted(r.doc_id for r in got) == [200, 202, 204]


@pytest.mark.parametrize("text, spans", [
    (None, ""), ("", ""), ("x a.b@c.de_f@g.hi", "email:2:10,email:10:17"),
    ("1.2.3.4.5 256.1.1.1", "ip:0:7"), ("é😀 4111 1111 1111 1111", "card:3:22"), ("4111 1111 1111 1112", ""),
    ("call +1 (269) 555-3296.", "phone:5:22"), ("+123456", ""), ("9" * 3000, "")])
def test_fixed_patterns_give_code_points(spark, text, spans):
    found = pii._with_candidates(spark.createDataFrame([(text,)], "text string"))
    assert found.select(pii.written("_base")).first()[0] == spans


def test_learned_spans_are_those_that_fixed_patterns_miss(spark):
    """Made-up personal data: numbers run into the next one, or lack their plus sign; order numbers stay."""
    rng = np.random.default_rng(3)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    luhn = lambda n: sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(n)) % 10 == 0
    def card(valid):
        while luhn(n := "4" + digits(15)) != valid:
            pass
        return n
    texts = []
    for i in range(150):
        texts += [f"we met +1 ({digits(3)}) 555-{digits(4)} then", f"paid {card(True)} then", f"sent {card(False)} then", f"to {'jo' * (i % 5 + 1)}{i % 3 or ''}@b{i % 4 or ''}.example.com then"]
    first, second, decoy = card(True), card(True), card(False)
    missed = {1000: ("x +1 (826) 555-4081 190.137.223.204 y", "phone:2:19"), 1001: (f"x {first} {second} y", "card:2:18,card:19:35"),
              1002: (f"x {decoy} {first} y", "card:19:35"), 1003: ("x jo (at) b (dot) example (dot) com y", "email:2:35"), 1004: (None, ""), 1005: ("", "")}
    rows = list(enumerate(texts)) + [(i, text) for i, (text, _) in missed.items()]
    got = pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", pii.written(F.array_except("spans", "base"))).collect()
    assert {r[0]: r[1] for r in got if r[1]} == {i: spans for i, (_, spans) in missed.items() if spans}


def test_every_found_span_is_learned_from(spark):
    texts = spark.range(12_000).selectExpr("concat('to jo', id, '@b.example.com then') as text")  # made-up addresses
    assert pii._labelled(texts).where("label = 1").agg(F.sum("n")).first()[0] == 12_000 * len(pii.REWRITTEN["email"])


def test_counts_are_those_of_the_fixed_patterns(spark, scratch_dir, monkeypatch):
    # Made-up numbers and addresses; every candidate is accepted, so spans holds more than the patterns find.
    monkeypatch.setattr(pii, "trained_score", lambda docs: ("1D", 0.5))
    rows = [(1, "call 826-555-4081 or +1 (269) 555-3296"), (2, "jo (at) b (dot) com, a@b.cd"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = jobs.personal_data_spans(spark, scratch_dir).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in got] == [
        (0, 0, 0, 1, "phone:5:17,phone:21:38"), (1, 0, 0, 0, "email:0:19,email:21:27"), (0, 0, 0, 0, "")]


def test_redaction_takes_an_empty_table_and_keeps_columns_named_like_its_own_results(spark):
    rows = spark.createDataFrame([(1, "to a@b.cd", "mine", 7)], "doc_id long, text string, spans string, base int")
    assert [tuple(r) for r in pii.redacted(rows).collect()] == [(1, "to [EMAIL]", "mine", 7)]
    assert pii.redacted(rows.where("false")).collect() == []


def test_redaction_keeps_the_rest_and_other_columns(spark):
    rows = spark.createDataFrame([(1, "é a@b.cd, +12 345 678 90 end", "k"), (2, None, "k"), (2, "plain", "k")], "doc_id long, text string, kind string")
    assert sorted((r.doc_id, r.text or "", r.kind) for r in pii.redacted(rows).collect()) == [
        (1, "é [EMAIL], [PHONE] end", "k"), (2, "", "k"), (2, "plain", "k")]


@needs_tokenizers
def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = spark.createDataFrame(list(enumerate(TEXTS + ["<|endoftext|> İ ΣΑΣ. ﬁ"])), "doc_id long, text string")
    parts = packing.packed(packing.pieces(rows, file, 64), 64).toPandas().sort_values(["doc_id", "piece"])
    tokenizer = packing.Tokenizer.from_file(file)
    for doc, text in enumerate(TEXTS + ["<|endoftext|> İ ΣΑΣ. ﬁ"]):
        own = parts[parts["doc_id"] == doc]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (own["length"].iloc[:-1] == 64).all()
    for _, sequence in parts.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 64


@needs_tokenizers
def test_many_new_words_take_few_calls_of_the_tokenizer():
    class Counted:
        calls = 0

        def __init__(self, inner):
            self.inner = inner

        def __getattr__(self, name):
            Counted.calls += 1
            return getattr(self.inner, name)

    word_ids = packing.WordIds(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    for name, value in list(vars(word_ids).items()):
        if isinstance(value, packing.Tokenizer):
            setattr(word_ids, name, Counted(value))
    letters = "abcdefghij"
    text = " ".join(f"{a}{b}{c}{end}" for a in letters for b in letters for c in letters for end in ("", ".", "!!", "'s"))
    word_ids([text])
    assert len(text.split()) == 4000 and Counted.calls < 10


@needs_tokenizers
def test_remembered_words_give_the_tokenizers_ids():
    """Made-up texts of letters, marks, white space and special tokens in any order."""
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rng = np.random.default_rng(4)
    characters = [*map(chr, range(0x250)), *"\u0301\u03a3\u0430\u1100\u1161\u3000\u4e2d", *("'s", "'LL", "<|endoftext|>", " ", "a", "\u0130.") * 30]
    texts = ["".join(rng.choice(characters, int(n))) for n in rng.integers(0, 40, 3000)]
    word_ids, tokenizer = packing.WordIds(file), packing.Tokenizer.from_file(file)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in word_ids(texts)] == expected


@needs_tokenizers
def test_idle_workers_remember_no_words(spark):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = spark.range(2000).selectExpr("id as doc_id", "concat('word', id) as text").repartition(8)
    assert packing.pieces(rows, file).count() == 2000

    @F.pandas_udf("long")
    def remembered(ids):
        return ids * 0 + len(only_table(packing.WordIds, file).known)
    assert spark.range(0, 800, 1, 8).select(remembered("id").alias("n")).agg(F.max("n")).first()[0] == 0


def test_plan_uses_every_piece_once_and_prefers_the_tighter_pair():
    counts = np.zeros(11, np.int64)
    counts[[7, 2, 5, 4, 3]] = [1, 1, 0, 0, 0]
    assert packing.plan(counts, 10) == [([7, 2], 1)]
    counts = np.random.default_rng(2).integers(0, 9, 101)
    counts[0] = 0
    plan = packing.plan(counts, 100)
    assert (sum(times * np.bincount(p, minlength=101) for p, times in plan) == counts).all() and all(sum(p) <= 100 for p, _ in plan)
    gaps = []  # best-fit decreasing, piece by piece
    for size in np.repeat(np.arange(101), counts)[::-1]:
        best = min((i for i, gap in enumerate(gaps) if gap >= size), key=gaps.__getitem__, default=None)
        if best is None:
            gaps.append(100 - size)
        else:
            gaps[best] -= size
    assert sum(times for _, times in plan) <= len(gaps)


@needs_tokenizers
def test_nbest_equals_all_segmentations_and_decodes():
    pieces = nbest.Pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))

    def every(text, end):
        if not end:
            yield 0.0, ()
        else:
            for start, score, ids in pieces.edges(text, end):
                yield from ((s + score, p + ids) for s, p in every(text, start))

    for text in ("", "a", "the cat", "  x\ny é", "日本 語", "aaaa aa"):
        line = nbest.SPACE + text.replace(" ", nbest.SPACE) if text else ""
        want = sorted((round(s, 6) for s, _ in every(line, len(line))), reverse=True)[:5]
        got = pieces.segment(text, 5)
        assert [round(s, 6) for s, _ in got] == want and len({ids for _, ids in got}) == len(got)
        assert all(pieces.decode(ids) == text for _, ids in got)


@needs_tokenizers
def test_new_words_are_segmented_together(monkeypatch):
    """Made-up words, some with characters that are no piece, and some longer than those taken together."""
    pieces = nbest.Pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice([*"aeinrstthé'.1ß"], int(n))) for n in rng.integers(1, 20, 3000)] + ["ab\U0001f600c", "the" * 40]
    expected = {word: pieces.part(word) for word in words}
    calls, forward = [], nbest.Pieces.forward
    monkeypatch.setattr(nbest.Pieces, "forward", lambda self, word: calls.append(word) or forward(self, word))
    pieces.segment(" ".join(words), 1)
    assert len(calls) < 10
    pieces.learn(words)
    for word in words:
        score, cost, ids = pieces.known[word]
        assert (round(score, 6), round(cost, 6)) == (round(expected[word][0], 6), round(expected[word][1], 6))
        assert ids == expected[word][2] or cost < 1e-9  # of equal scores either may come first


@needs_tokenizers
def test_segmentations_stay_with_their_texts_when_handed_on_in_portions(spark):
    # The ids of each long text fill a portion of their own.
    model, texts = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), ["a " * 600_000, None, "b " * 600_000, "", "the cat"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    best = nbest.segmented(rows, model).select("doc_id", "text", F.expr("segmentations[0].ids").alias("ids"))
    found = nbest.decoded(best, model).where("decoded = coalesce(text, '')")
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>a &amp; b", "a & b"),
    ("<head><title>T</title></head><nav>Menu</nav><header>Top</header><article><h1>Head</h1><p>One <b>two</b>\n three.<p>Four"
     "<script>x</script></article><div class='comments'><p>Reader says a long thing here</p></div><footer>End</footer>", "Head One two three. Four"),
    ("<div class='sidebar'>Links</div><main><form>Name</form><p>Body text</p></main>", "Body text"),
    (f"<div><section><p>{'Long text. ' * 99}</p></section><section><h2>Two</h2><p>Short.</p></section><div><section>Three.</section></div></div>"
     "<div><div><a>x</a><a>y</a></div></div>", "Long text. " * 99 + "Two Short. Three."),
    (f"<div>Beside</div><article>{'Long text. ' * 99}</article><article>Short.</article>", "Long text. " * 99 + "Short.")])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_archives_give_back_every_page_in_order(spark):
    body = "y\r\n\r\nz" * 300
    rows = spark.createDataFrame([(1, None, None), (2, "http://b.org/é", body), (3, "http://a.org/", body), (None, "c", "WARC/1.1\r\n"), (2, "http://b.org/é", body)],
                                 "page_id long, url string, html string")
    path = fresh_dir(spark, "archives")
    warc.write_archives(rows, path, "2025-01-01T00:00:00Z")
    got = warc.capture_index(spark, path).collect()
    assert [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got] == [
        (1, "response", None, 0), (None, "response", None, 10), (3, "response", None, 1800), (2, "revisit", 3, 1800), (2, "revisit", 3, 1800)]
    empty = fresh_dir(spark, "archives")
    warc.write_archives(rows.limit(0), empty, "2025-01-01T00:00:00Z")
    assert warc.capture_index(spark, empty).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 5, 8])
def test_loser_tree_merges_runs(count):
    rng = np.random.default_rng(count)
    entry = lambda k, run: (str(k), "t", k, "u", "response", "d", 1, None, str(run), k)
    runs = [[entry(k, i) for k in sorted(rng.integers(0, 9, i * 3).tolist())] for i in range(count)]
    assert list(warc.merged(runs)) == sorted((x for run in runs for x in run), key=warc.order)


PARAGRAPH = "<p>" + "Some real text of the page stands here, and is long enough. " * 6 + "</p>"
ARTICLE = f"<article>{PARAGRAPH}</article>"
INTRODUCTION = "<p>One line of introduction.</p>"


@pytest.mark.parametrize("html, before", [
    (f"<html><head><title>x</title><body>{ARTICLE}", ""), (f'<div class="content with-sidebar">{PARAGRAPH}</div>', ""),
    (f'<article class="post no-comments">{PARAGRAPH}</article>', ""), (f'<section id="social-policy">{PARAGRAPH}</section>', ""),
    (f'<p class="notice">Hidden<div>{PARAGRAPH}</div>', ""), (f"<form><nav>menu</nav>{ARTICLE}</form>", ""),
    (f"<body>{INTRODUCTION}{ARTICLE}", "One line of introduction. "), (f"<body><div>{INTRODUCTION}</div>{ARTICLE}", "One line of introduction. "),
    (f'{ARTICLE}<form>Your name <input></form><div class="site-footer">a</div><div class="share-buttons">b</div><div class="ad-slot">c</div>', "")])
def test_whole_articles_are_found_on_unusual_pages(html, before):
    assert main_text.main_text(html) == before + " ".join(re.sub("<.*?>", "", PARAGRAPH).split())
