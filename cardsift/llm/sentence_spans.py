"""Passages repeated across documents, found as runs of consecutive sentences.

Every run of SPAN sentences is hashed and all runs are compared at once. A run
of few characters is lengthened, once by the sentences after it and once by those
before it, until it has MIN_CHARS; so each sentence of a copy lies in some run. The
first occurrence of a run, by document and place, stays; sentences that lie in
any later occurrence are repeats.

Defined cases: null and empty texts have no sentences; rows without an id are
left out; of rows with the same id and text only one takes part; other columns
are ignored. A text of fewer than SPAN sentences is one run. A text of fewer than
MIN_CHARS characters has no run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardsift.llm.common import SALTS, saved

SPAN = 2
#: Runs with fewer characters recur by chance and are no passages.
MIN_CHARS = 90
#: A run is written as place * WIDTH + size while runs found twice are dropped; a size stays below it.
WIDTH = 256
#: A sentence with its end marks and the white space after it; the matches cover the whole text.
SENTENCE = "(?:[^.!?\\n]++[.!?\\n]*+|[.!?\\n]++)\\s*+"


def sentences(text: Column) -> Column:
    """The text cut into sentences; joined again they give the text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE), F.lit(0))


def _lengthened(part: str) -> str:
    """How many sentences from the beginning of ``part`` make a run of MIN_CHARS, or 0 if all are too few."""
    return f"""aggregate({part}, struct(0 as n, 0 as chars),
        (a, y) -> if(a.n >= {SPAN} and a.chars >= {MIN_CHARS}, a, struct(a.n + 1 as n, a.chars + length(y) as chars)),
        a -> if(a.chars >= {MIN_CHARS}, a.n, 0))"""


def _runs(docs: DataFrame) -> DataFrame:
    """(doc_id, place, size, run) for each run of sentences: its first sentence's number, how many it has, and its hash."""
    cut = docs.where("doc_id is not null").select("doc_id", F.transform(sentences(F.col("text")), lambda x: F.trim(x)).alias("s"))
    most = MIN_CHARS + 1  # sentences have a character at least, but for a first one of spaces
    after = _lengthened(f"slice(s, i + 1, {most})")
    before = _lengthened(f"reverse(slice(s, greatest(i + {SPAN + 1 - most}, 1), least(i + {SPAN}, {most})))")
    ranges = f"""array_distinct(
        case when size(s) < {SPAN} then array(if(length(array_join(s, '')) >= {MIN_CHARS}, bigint(size(s)), 0L))
        else flatten(transform(slice(s, 1, greatest(size(s) - {SPAN - 1}, 0)), (x, i) -> case
            when length(x) + {' + '.join(f'length(s[i + {k}])' for k in range(1, SPAN))} >= {MIN_CHARS} then array(bigint(i) * {WIDTH} + {SPAN})
            else array(bigint(i) * {WIDTH} + {after}, bigint(i + {SPAN} - {before}) * {WIDTH} + {before}) end)) end)"""
    return cut.select("doc_id", F.explode(F.expr(f"""transform({ranges}, r -> struct(
        int(r div {WIDTH}) as place, int(r % {WIDTH}) as size,
        if(r % {WIDTH} > 0, xxhash64(slice(s, int(r div {WIDTH}) + 1, int(r % {WIDTH}))), null) as run))""")).alias("r")).select(
        "doc_id", "r.*").where("run is not null")


def repeated_sentences(docs: DataFrame) -> DataFrame:
    """(doc_id, places, first_docs): the numbers of each document's repeated sentences, and where they stand first.

    Documents without repeats have no row. A run shared by very many documents
    is counted before it is shuffled, and joined back in SALTS parts.
    """
    runs = saved(_runs(docs), "runs")
    firsts = runs.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    spread = firsts.select("run", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    later = runs.withColumn("salt", F.pmod(F.xxhash64("doc_id", "place"), F.lit(SALTS)).cast("int")).join(
        spread, ["run", "salt"]).where("struct(doc_id, place) > first")
    covered = later.groupBy("doc_id").agg(
        F.collect_set(F.struct("place", "size")).alias("found"), F.collect_set("first.doc_id").alias("first_docs"))
    return covered.select("doc_id", F.array_sort(F.array_distinct(F.flatten(F.transform(
        "found", lambda x: F.sequence(x["place"], x["place"] + x["size"] - 1))))).alias("places"), F.array_sort("first_docs").alias("first_docs"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, first_docs, n_sentences, n_repeated, text): documents with repeats, and their text without these."""
    found = repeated_sentences(docs)
    texts = docs.select("doc_id", "text").join(found, "doc_id")
    cut = texts.withColumn("s", sentences(F.col("text")))
    # A flag for each sentence, so that long texts with many repeats need no search for each sentence.
    flagged = cut.withColumn("kept", F.expr("""
        array_except(transform(s, (x, i) -> i), places)"""))
    return flagged.select("doc_id", "first_docs", F.size("s").alias("n_sentences"), F.size("places").alias("n_repeated"),
                          F.array_join(F.transform("kept", lambda i: F.get("s", i)), "").alias("text"))
