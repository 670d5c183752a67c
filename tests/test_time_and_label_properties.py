"""Generated time texts and label lists agree with the row-by-row rules."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from cardsift.functions.time import event_time
from cardsift.operators import scoring
from cardsift.schemas import PREDICTIONS
from tests import brute_force as bf

# Time texts made up for the test, valid and invalid.
digits = st.text(alphabet="0123456789", min_size=1, max_size=13)


@st.composite
def date_times(draw):
    y = draw(st.integers(1, 9999))
    mo, d = draw(st.integers(0, 13)), draw(st.integers(0, 32))
    text = f"{y:04d}-{mo:02d}-{d:02d}"
    if draw(st.booleans()):
        h, mi, s = draw(st.integers(0, 25)), draw(st.integers(0, 61)), draw(st.integers(0, 61))
        text += draw(st.sampled_from([" ", "T", "t", "  "])) + f"{h:02d}:{mi:02d}:{s:02d}"
        text += draw(st.sampled_from(["", "", "Z", "z", "+00:00"]))
    return text + draw(st.sampled_from(["", "", "", " ", "\n"]))


texts = st.one_of(digits, date_times(), st.text(max_size=12))
settings_ = settings(max_examples=10, deadline=None,
                     suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])


@settings_
@given(st.lists(texts, min_size=5, max_size=40))
def test_time_texts_match_the_rule(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", F.unix_seconds(event_time(F.col("t"))).alias("s")).collect()}
    for i, text in enumerate(batch):
        want = bf.event_time(text)
        assert got[i] == (None if want is None else int(want.timestamp())), text


entries = st.fixed_dictionaries({
    "label": st.one_of(st.none(), st.sampled_from(["0", "1", " 1", "1 ", "fraud", ""])),
    "score": st.one_of(st.none(), st.sampled_from([0.0, 0.5, 0.1, 0.9, -0.2]),
                       st.floats(min_value=-1, max_value=1, allow_nan=False)),
})


@settings_
@given(st.lists(st.one_of(st.none(), st.lists(entries, max_size=5)), min_size=5, max_size=40))
def test_label_folds_match_the_rules(spark, batch):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)],
                               f"i int, predictions {PREDICTIONS.simpleString()}")
    for mode in ("argmax", "sticky"):
        got = {r.i: (r.ml_fraud_status, r.top_score) for r in scoring.select_label(df, mode).collect()}
        for i, predictions in enumerate(batch):
            assert got[i] == bf.fold(predictions, mode), (mode, predictions)
