"""Personal data in texts: fixed patterns, and learned decisions on further candidates.

Fixed patterns miss numbers that run into the next one, lack their plus sign or
have unusual separators, and addresses with their marks spelled out. Generators
with high recall propose such spans, several for one place. Boosted trees score
each by its format and the words around it; a threshold calibrated on candidates
held back from training selects the spans to add to those that the fixed
patterns find. The trees learn from found spans that are rewritten in the ways
the patterns miss. Everything runs in Spark's own expressions: the trained trees
become one expression, so texts are neither shuffled nor handed to Python.

Defined cases: a null text is empty and has no spans; other columns pass through;
repeated rows get equal results; an empty table gives an empty result. If the
labelled candidates lack either class, or no threshold is precise enough, only
the fixed patterns count.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window, functions as F

from cardsift.llm.common import saved

KINDS = ("email", "ip", "card", "phone")
# Look-behinds and possessive repeats find what the plain patterns find, without retries in long runs.
EMAIL = "(?:\\\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\\\.[A-Za-z0-9-]++)++"
IP = "(?<![0-9])[0-9]++\\\\.[0-9]++\\\\.[0-9]++\\\\.[0-9]++"
CARD = "[0-9](?:[\\\\x20-]?[0-9])++"
PHONE = "\\\\+[0-9][\\\\x20().0-9-]+[0-9]"
#: Numbers of 10 to 19 digits with separators, but not from a date on: the longest at a place, the shortest, and
#: the shortest of 16 digits or more. Then addresses with their marks spelled out.
NUMBER, SHORT, CARD_LIKE = (
    "(?<![0-9])(?![12][0-9]{3}[.-][0-9]{1,2}[.-])[(+]?[0-9](?:[\\\\x20().-]{0,2}[0-9])" + more + "(?![0-9])"
    for more in ("{9,18}", "{9,18}?", "{15,18}?"))
SPELLED = ("(?<![\\\\p{L}0-9._%+-])[\\\\p{L}0-9._%+-]{1,64}+\\\\x20?(?:@|\\\\(at\\\\)|\\\\[at\\\\])\\\\x20?[\\\\p{L}0-9-]{1,63}+"
           "(?:\\\\x20?(?:\\\\.|\\\\(dot\\\\)|\\\\[dot\\\\])\\\\x20?[\\\\p{L}0-9-]{1,63}+){1,8}")
PRECISION = 0.98
#: Held-back candidates at or above the threshold that must support its precision.
SUPPORT = 20
#: Candidates that a leaf needs, so that single missed spans, labelled wrong, do not count.
LEAF = 10
#: Bounds tried for a feature. Spark looks at every row for them up to the square of this number.
BOUNDS = 512
CONTEXT = 24


def _digits(t: str) -> str:
    return f"regexp_replace({t}, '[^0-9]', '')"


LONG_NUMBER = "_text rlike '[0-9](?:[\\\\x20().-]{0,2}[0-9]){9}'"
#: For each kind of match: what a text must hold to be searched at all, the pattern, and the test for each match x.
SEARCHES = {
    "email": ("instr(_text, '@') > 0", EMAIL, "true"),
    "ip": ("_text rlike '[0-9][.][0-9]'", IP,
           "forall(split(x.t, '[.]'), p -> coalesce(try_cast(p as decimal(38,0)) <= 255, ltrim('0', p) = ''))"),
    "card": ("_text rlike '[0-9](?:[\\\\x20-]?[0-9]){15}'", CARD,
             f"length({_digits('x.t')}) between 16 and 19 and luhn_check({_digits('x.t')})"),
    "phone": ("instr(_text, '+') > 0", PHONE, f"length({_digits('x.t')}) between 8 and 15"),
    "number": (LONG_NUMBER, NUMBER, "true"),
    "short": (LONG_NUMBER, SHORT, "true"),
    "card_like": (LONG_NUMBER, CARD_LIKE, "true"),
    "spelled": ("_text rlike '@|[(\\\\[]at[)\\\\]]'", SPELLED, "true"),
}

#: Format and context of a candidate c.
FEATURES = {
    "digits": f"length({_digits('c.t')})",
    "letters": "length(regexp_replace(c.t, '[^\\\\p{L}]', ''))",
    "groups": "size(split(c.t, '[^0-9]+'))",
    "dots": "length(c.t) - length(replace(c.t, '.', ''))",
    "dashes": "length(c.t) - length(replace(c.t, '-', ''))",
    "brackets": "length(c.t) - length(replace(c.t, '(', ''))",
    "longest": "array_max(transform(split(c.t, '[^0-9]+'), p -> length(p)))",
    "last": "length(element_at(split(c.t, '[^0-9]+'), -1))",
    "checked": f"int(luhn_check({_digits('c.t')}))",
    "continued": "int(substring(_text, c.e + 1, 3) rlike '^[\\\\x20().-]{1,2}[0-9]')",
    "glued": f"int(substring(_text, c.e + 1, 1) rlike '[\\\\p{{L}}_=/:]' or substring(_text, greatest(c.s, 1), int(c.s > 0)) rlike '[\\\\p{{L}}_=/:#$]')",
    "named": f"""int(lower(substring(_text, greatest(c.s - {CONTEXT}, 0) + 1, least(c.s, {CONTEXT})))
        rlike 'phone|tel|call|mobile|fax|cell|card|visa|mail|contact')""",
    "counted": f"""int(lower(substring(_text, greatest(c.s - {CONTEXT}, 0) + 1, least(c.s, {CONTEXT})))
        rlike 'order|invoice|isbn|issn|version|page|part|model|serial|doi|date|id[ :]')""",
}


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Add _base and _proposed: arrays of (kind, s, e, t), the code points from s to before e and their text."""
    found = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    empty = F.expr("cast(array() as array<string>)")
    for kind, (worth, pattern, _) in SEARCHES.items():
        found = found.withColumns({
            f"_t_{kind}": F.when(F.expr(worth), F.expr(f"regexp_extract_all(_text, '{pattern}', 0)")).otherwise(empty)})
    # The pieces between the matches give their places.
    for kind, (_, pattern, _) in SEARCHES.items():
        found = found.withColumn(f"_s_{kind}", F.expr(f"""case when size(_t_{kind}) = 0 then cast(array() as array<int>)
            else aggregate(zip_with(slice(split(_text, '{pattern}', -1), 1, size(_t_{kind})), _t_{kind},
                                    (gap, t) -> struct(length(gap) as gap, length(t) as size)),
                struct(0 as at, cast(array() as array<int>) as s),
                (a, x) -> struct(a.at + x.gap + x.size as at, concat(a.s, array(a.at + x.gap)) as s), a -> a.s) end"""))
    spans = {kind: f"""filter(zip_with(_t_{kind}, _s_{kind}, (t, s) -> struct('{kind}' as kind, s as s, s + length(t) as e, t as t)),
        x -> {test})""" for kind, (_, _, test) in SEARCHES.items()}
    return found.withColumns({
        "_base": F.expr(f"concat({', '.join(spans[k] for k in KINDS)})"),
        "_proposed": F.expr(f"""concat(array_distinct(transform(concat({spans['number']}, {spans['short']}, {spans['card_like']}),
            x -> struct('number' as kind, x.s as s, x.e as e, x.t as t))), {spans['spelled']})"""),
    }).drop(*[f"_{x}_{kind}" for kind in SEARCHES for x in "ts"])


def _kind(c: str) -> str:
    """A candidate's own kind: long numbers are cards, the others phones."""
    return f"case when {c}.kind = 'spelled' then 'email' when length({_digits(c + '.t')}) >= 16 then 'card' else 'phone' end"


def _overlapped(c: str) -> str:
    return f"exists(_base, b -> b.s < {c}.e and {c}.s < b.e)"


def _tree(lines: list[str]) -> str:
    """A tree as nested conditions, from the lines that Spark prints for it."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return line.split(":")[1].strip() + "D"
    feature, bound = re.fullmatch(r"If \(feature (\d+) <= ([-\d.E]+)\)", line).groups()
    yes = _tree(lines)
    lines.pop(0)  # the line of the other branch
    return f"(case when f[{feature}] <= {bound}D then {yes} else {_tree(lines)} end)"


#: Ways to write a found span x that the fixed patterns miss, each as (span, what follows it).
REWRITTEN = {
    "phone": [("ltrim('+', x.t)", "''"), ("ltrim('.', regexp_replace(x.t, '[^0-9]+', '.'))", "''"),
              ("x.t", "concat(' ', 100 + pmod(h, 90), '.', pmod(h, 199), '.', pmod(h, 251), '.', pmod(h, 241))")],
    "card": [(f"regexp_replace({_digits('x.t')}, '([0-9]{{4}})(?=[0-9])', '$1.')", "''"), ("x.t", "concat(' ', 100 + pmod(h, 900))"),
             ("x.t", "concat(' ', 1000000000000000 + pmod(h, 9000000000000000))")],
    "email": [("replace(replace(x.t, '@', ' (at) '), '.', ' (dot) ')", "''"),
              ("replace(replace(x.t, '@', '[at]'), '.', '[dot]')", "''"), ("replace(x.t, '@', ' @ ')", "''")],
    "": [("x.t", "''")],
}


def _labelled(docs: DataFrame) -> DataFrame:
    """Candidates around every place, counted (n) by features, label and half, to which a place's hash assigns it.

    A place is a span that a fixed pattern found, or a candidate that none confirms. A found span
    is rewritten; of the candidates then proposed there, the one that covers it exactly is right.
    Unconfirmed numbers beside others are left out: the fixed patterns may have missed them.
    """
    places = _with_candidates(docs).select("_text", F.explode(F.expr(
        f"concat(filter(_base, b -> b.kind != 'ip'), transform(filter(_proposed, c -> not {_overlapped('c')}), "
        "c -> struct('' as kind, c.s as s, c.e as e, c.t as t)))")).alias("x")).selectExpr(
            "x", "xxhash64(x.t, x.s, _text) as h", f"substring(_text, greatest(x.s - {CONTEXT}, 0) + 1, least(x.s, {CONTEXT})) as before",
            f"substring(_text, x.e + 1, {CONTEXT}) as after")
    places = places.where("x.kind != '' or not (before rlike '[0-9][\\\\x20().-]{1,2}$' or after rlike '^[\\\\x20().-]{1,2}[0-9]')")
    places = saved(places, "places")
    ways = " ".join(f"when '{kind}' then array({', '.join(f"named_struct('t', {t}, 'next', {follows})" for t, follows in ways)})"
                    for kind, ways in REWRITTEN.items())
    texts = places.withColumn("way", F.explode(F.expr(f"case x.kind {ways} end"))).selectExpr(
        "h", "x.kind != '' as found", "length(before) as s", "length(before) + length(way.t) as e",
        "concat(before, way.t, way.next, after) as text")
    rows = _with_candidates(texts).select("*", F.explode("_proposed").alias("c")).where("c.s < e and s < c.e").selectExpr(
        "pmod(h, 2) as half", "double(found and c.s = s and c.e = e) as label", *[f"double({sql}) as {name}" for name, sql in FEATURES.items()])
    return rows.groupBy(rows.columns).agg(F.count("*").alias("n"))


def _taught(rows: DataFrame) -> str | None:
    """Boosted trees over counted candidates, as one expression over the feature array f; None if a class is missing."""
    total, classes = rows.agg(F.sum("n"), F.count_distinct("label")).first()
    if classes < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, maxBins=BOUNDS, weightCol="n", seed=7,
                          minWeightFractionPerNode=min((LEAF - 0.5) / total, 0.49)).fit(rows)
    trees = [_tree([x for x in tree.toDebugString.split("\n")[1:] if x.strip()]) for tree in model.trees]
    return " + ".join(f"{weight}D * {tree}" for weight, tree in zip(model.treeWeights, trees))


def trained_score(docs: DataFrame) -> tuple[str, float] | None:
    """Score expression over a candidate's feature array f, and the threshold to accept; None without one.

    The trees learn from all candidates. For the threshold, each half of them is scored by trees taught the other half.
    """
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(saved(_labelled(docs), "candidates"))
    first, second = (_taught(rows.where(f"half = {half}")) for half in (0, 1))
    if first is None or second is None:
        return None
    held = rows.withColumn("f", F.array(*FEATURES)).selectExpr("label", "n", f"case half when 0 then {second} else {first} end as score")
    ranked = held.groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).select(
        "score", *[F.sum(x).over(Window.orderBy(F.desc("score"))).alias(x) for x in ("right", "n")])
    low = ranked.where(f"right >= {PRECISION} * n and n >= {SUPPORT}").agg(F.min("score")).first()[0]
    return None if low is None else (_taught(rows), max(low, 0.0))


def _judged(docs: DataFrame) -> DataFrame:
    """Add _base and _spans: arrays of (kind, s, e) ordered by kind and place."""
    learned = trained_score(docs)
    found = _with_candidates(docs)
    features = ", ".join(f"double({sql})" for sql in FEATURES.values())
    if learned:
        score, low = learned
        scored = f"""filter(transform(transform(filter(_proposed, c -> not {_overlapped('c')}),
            c -> struct({_kind('c')} as kind, c.s as s, c.e as e, array({features}) as f)),
            x -> struct(x.s as s, x.e as e, x.kind as kind, aggregate(array(x.f), 0D, (a, f) -> {score}) as score)),
            x -> x.score >= {low!r}D)"""
        # By place; of accepted candidates that overlap, the one with the higher score stays.
        added = f"""aggregate(array_sort({scored}), cast(array() as array<struct<s: int, e: int, kind: string, score: double>>),
            (a, x) -> case when size(a) = 0 or a[size(a) - 1].e <= x.s then concat(a, array(x))
                when a[size(a) - 1].score < x.score then concat(slice(a, 1, size(a) - 1), array(x)) else a end)"""
    else:
        added = "cast(array() as array<struct<kind: string, s: int, e: int>>)"
    plain = "x -> struct(x.kind as kind, x.s as s, x.e as e)"
    order = f"array({', '.join(repr(k) for k in KINDS)})"
    return found.withColumn("_spans", F.expr(f"""transform(array_sort(transform(
        concat(transform(_base, {plain}), transform({added}, {plain})),
        x -> struct(array_position({order}, x.kind) as k, x.s as s, x.e as e, x.kind as kind))), {plain})""")).withColumn(
            "_base", F.expr(f"transform(_base, {plain})")).drop("_text", "_proposed")


def personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``spans`` to each row: arrays of (kind, s, e) ordered by kind and place.

    base holds what the fixed patterns find, spans the accepted candidates too. An accepted
    candidate that overlaps a base span is left out. Columns of these names are replaced.
    """
    return _judged(docs.drop("base", "spans")).withColumnsRenamed({"_base": "base", "_spans": "spans"})


def written(spans: str | Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["s"], x["e"])), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """The rows with each span of personal data in ``text`` replaced by its kind in square brackets."""
    found = _judged(docs)
    # By place; a span that begins inside an earlier one only widens what is cut.
    cut = F.expr("""aggregate(array_sort(transform(_spans, x -> struct(x.s as s, x.e as e, x.kind as kind))),
        struct(0 as at, cast(array() as array<string>) as parts),
        (a, x) -> struct(greatest(a.at, x.e) as at, case when x.s < a.at then a.parts
            else concat(a.parts, array(substring(text, a.at + 1, x.s - a.at), concat('[', upper(x.kind), ']'))) end as parts),
        a -> concat(array_join(a.parts, ''), substring(text, a.at + 1)))""")
    return found.withColumn("text", F.when(F.size("_spans") > 0, cut).otherwise(F.col("text"))).select(docs.columns)
