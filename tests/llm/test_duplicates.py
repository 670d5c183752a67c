"""Duplicate finders against brute force, on small tables made up for the test."""

import importlib
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardsift.llm import sentence_spans, simhash, suffixes, vector_graph
from cardsift.llm.common import components, portions

R = random.Random(5)
COLUMNS = "doc_id long, text string, place string, spans string"


def words(n):
    return ["".join(R.choices("abcdefgh", k=5)) for _ in range(n)]


def table(spark, texts):
    """Documents with further columns, whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "p", "s") for i, t in texts], COLUMNS)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(50, i) for i in range(51, 80)]
    links = spark.createDataFrame(chain + star + [(3, 3), (None, 4)], "a long, b long")
    assert dict(map(tuple, components(links).collect())) == {i: 10 for i in range(10, 41)} | {i: 50 for i in range(50, 80)}
    assert components(links.limit(0)).count() == 0


def test_portions_hold_every_item_once():
    assert [(x.start, x.stop) for x in portions([3, 3, 3, 30, 0, 1], 8)] == [(0, 2), (2, 3), (3, 5), (5, 6)]
    assert list(portions([], 8)) == []


def test_idle_workers_hold_no_tables_of_powers(spark):
    docs = table(spark, [(i, " ".join(words(60))) for i in range(80)]).repartition(8)
    assert suffixes.suffixes(docs).count() > 80

    @F.pandas_udf("long")
    def held(ids):
        return ids * 0 + importlib.import_module("cardsift.llm.suffixes").powers.cache_info().currsize
    assert spark.range(0, 800, 1, 8).select(held("id").alias("n")).agg(F.max("n")).first()[0] == 0


def test_every_near_pair_of_fingerprints_passes_some_chain():
    masks = simhash.chain_masks()
    for _ in range(300):
        bits = sum(1 << b for b in R.sample(range(64), R.randint(0, 6)))
        x = np.full(simhash.SEGMENTS, bits, np.uint64)
        found = len(simhash.within(x, np.arange(simhash.SEGMENTS), 4, masks)) > 0
        assert found == (bits.bit_count() <= 4)


def test_large_groups_keep_every_link():
    near = np.array([1 << i for i in range(40)] + [0xFFFF << 40], np.uint64)  # all within two bits, but for one
    a, b = simhash.group_links(np.zeros(41, np.int64), near & ~np.uint64(0x1FFF), np.arange(41), 4)
    reached = {0}
    for _ in range(41):
        reached |= {y for pair in zip(a.tolist(), b.tolist()) for y in pair if reached & set(pair)}
    assert reached == set(range(40))


def test_simhash_classes_equal_brute_force(spark):
    base = words(150)
    texts = [(i, " ".join(base[:140] + words(i % 12))) for i in range(40)] + [(90, None), (91, ""), (92, " \t"), (None, "x y"), (93, "Ab cd"), (94, "aB\ncd")]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {i: simhash.fingerprint(t) & (1 << 64) - 1 for i, t in texts if i is not None}
    label = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                label[a] = label[b] = min(label[a], label[b])
    assert got == label | {None: None}
    assert label[92] == 90 and label[94] == 93
    assert simhash.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_repeated_passages_are_cut_from_later_documents(spark):
    shared, short = words(50), words(30)
    docs = {1: words(80) + shared + words(30), 2: words(33) + shared + words(100), 3: words(200), 4: words(30) + short, 5: short + words(40)}
    texts = [(i, " ".join(w)) for i, w in docs.items()] + [(6, None), (7, ""), (8, " ".join(docs[3])), (None, " ".join(docs[3]))]
    got = {r.doc_id: r for r in suffixes.without_repeats(table(spark, texts)).collect()}
    assert got[2].text.split() == docs[2][:33] + docs[2][83:] and got[2].first_docs == [1]
    assert got[8].text == "" and got[8].first_docs == [3]
    for i in (1, 3, 4, 5):
        assert got[i].text == " ".join(docs[i]) and not got[i].removed
    assert got[6].text is None and got[7].text == "" and len(got) == len(texts) and got[1].place == "p"
    assert suffixes.without_repeats(table(spark, texts).limit(0)).count() == 0


def test_repeated_rows_keep_their_text(spark):
    text, other = " ".join(words(120)), " ".join(words(120))
    rows = table(spark, [(1, text), (1, text), (1, text), (2, "new " + text), (3, other), (None, other), (None, other)])
    got = sorted((r.doc_id or 0, r.text) for r in suffixes.without_repeats(rows).collect())
    assert got == [(0, other), (0, other), (1, text), (1, text), (1, text), (2, "new "), (3, other)]
    once = corpus_pipeline.drop_near_duplicates(spark, table(spark, [(1, text), (1, text), (3, other), (None, other), (None, other), (4, other)]), "")
    assert sorted((r.doc_id or 0, r.text) for r in once.collect()) == [(0, other), (0, other), (1, text), (3, other)]
    assert sorted((r.doc_id or 0, r.text) for r in corpus_pipeline.cut_repeated_passages(spark, once, "").collect()) == [
        (0, other), (0, other), (1, text), (3, other)]


def test_a_match_is_found_across_ranges_of_one_suffix(spark):
    found = spark.createDataFrame([(7, i, 0) for i in range(1, 7)] * 2, "gram long, doc_id long, place int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sorted(r.doc_id for r in suffixes.neighbours(found).collect()) == [2, 3, 4, 5, 6]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeated_sentences_are_cut_from_later_documents(spark):
    run = " ".join(f"{' '.join(words(6)).capitalize()}." for _ in range(4))
    texts = [(1, f"First here. {run}"), (2, f"Other start here. {run} And an end."), (3, "A. B. C. D."), (4, "A. B. C. D."), (5, None), (6, "")]
    got = sentence_spans.repeated_passages(table(spark, texts)).collect()
    assert [(r.doc_id, r.first_docs, r.text, r.n_repeated) for r in got] == [(2, [1], "Other start here. And an end.", 4)]
    assert sentence_spans.repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_short_sentences_and_texts_of_few_sentences_are_compared(spark):
    short = " ".join(f"{w}." for w in words(40))
    ends = f"{' '.join(words(20))}. A. B. C. D."
    single, double = " ".join(words(50)), f"{' '.join(words(30))}. {' '.join(words(30))}."
    texts = [(1, short), (2, short), (3, f"Before it. {short} After it."), (4, single), (5, single), (6, double), (7, double),
             (8, f"{ends} More here."), (9, ends), (10, "Yes. No."), (11, "Yes. No.")]
    got = {r.doc_id: (r.first_docs, r.text) for r in sentence_spans.repeated_passages(table(spark, texts)).collect()}
    assert got == {2: ([1], ""), 3: ([1], "Before it. After it."), 5: ([4], ""), 7: ([6], ""), 9: ([8], "")}


@pytest.mark.parametrize("size", [700])
def test_near_vectors_equal_brute_force(spark, size):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(size, 16))
    x[::5] = x[0] + 0.2 * rng.normal(size=x[::5].shape)
    x[7] = x[8]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] * 16), (1005, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(size, dtype=bool)
    got = {r.vec_id: r for r in vector_graph.near_vectors(rows).collect()}
    assert sum(got[i].n_links for i in range(size)) >= 0.99 * linked.sum()
    assert all(got[i].n_links <= linked[i].sum() for i in range(size))
    assert got[8].component_id == 7 and got[7].kept and not got[8].kept
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in odd)


def test_linked_vectors_share_a_component_in_any_shard(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 150)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(1, keepdims=True) * x
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    x = np.concatenate([x, 0.92 * x + np.sqrt(1 - 0.92 ** 2) * side])  # each vector with one at cosine 0.92
    others = [(5000, [1.0, 2.0]), (5001, [1.0, 2.0]), (5002, [2.0, -1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + others, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_graph.near_vectors(rows).collect()}
    linked = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    found = [i for i in range(600) if got[i].component_id == got[i + 600].component_id]
    assert len(found) >= 0.98 * 600
    for i in range(len(x)):
        assert got[i].n_links <= linked[i].sum() and (got[i].n_links > 0) == (i % 600 in found)
        assert got[i].kept == (got[i].component_id == i) and (got[i].kept or got[i].n_links)
    assert all(got[i].n_links and got[i + 600].n_links for i in found)
    assert [(got[i].n_links, got[i].component_id) for i, _ in others] == [(1, 5000), (1, 5000), (0, 5002)]


def test_recall_of_ordinary_vectors_is_not_hidden_by_a_dense_group():
    expected = pd.Series({i: 5000 for i in range(100)} | {i: 1 for i in range(100, 200)} | {200: 0})
    found = expected.where(expected.index < 180, 0)
    assert vector_graph.recall(found, expected) == pytest.approx(0.8)
    assert vector_graph.recall(expected, expected) == vector_graph.recall(found[:0], expected[200:]) == 1
