"""Generated payloads: Spark's parse agrees with the row-by-row rules."""

import json

from hypothesis import HealthCheck, given, settings, strategies as st

from cardsift.operators import ingest
from cardsift.schemas import MESSAGE
from tests import brute_force as bf

# All values below are made up for the test, including the deliberately
# broken payloads.
scalars = st.one_of(
    st.none(), st.booleans(),
    st.integers(min_value=-10**20, max_value=10**20),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(alphabet=st.sampled_from(list("0123456789.-+eE abc,}]\"\\é\u00a0")), max_size=12),
)
good_number = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.integers(min_value=-10**6, max_value=10**6),
    st.decimals(allow_nan=False, allow_infinity=False, places=3,
                min_value=-10**6, max_value=10**6).map(str))
good_text = st.text(max_size=10)
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=6)


@st.composite
def payloads(draw):
    fields = {}
    for key in bf.SIX:
        if draw(st.integers(0, 9)) != 7:
            good = good_number if key in bf.NUMBERS else good_text
            fields[key] = draw(st.one_of(good, good, good, good, values))
    for _ in range(draw(st.integers(0, 2))):
        fields[draw(st.sampled_from(["note", "Amount", "merchant", "x,}"]))] = draw(values)
    items = list(fields.items())
    draw(st.randoms()).shuffle(items)
    sep = draw(st.sampled_from([",", ", ", ",\r\n\t", " ,\n"]))
    colon = draw(st.sampled_from([":", ": ", " : "]))
    body = sep.join(f"{json.dumps(k)}{colon}{json.dumps(v)}" for k, v in items)
    if draw(st.booleans()):
        body += draw(st.sampled_from([",", ", ", ",\r\n\t\r\n"]))
    if items and draw(st.integers(0, 9)) == 7:
        body += sep + f"{json.dumps(items[0][0])}{colon}1"  # a duplicate key
    text = "{" + body + "}"
    if draw(st.integers(0, 19)) == 7:
        text = text[: draw(st.integers(0, len(text)))]
    return text.encode("utf-8")


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads(), min_size=5, max_size=25))
def test_generated_payloads_match_the_rules(spark, batch):
    rows = [(str(i), None, bytearray(p)) for i, p in enumerate(batch)]
    got = ingest.classify_messages(spark.createDataFrame(rows, MESSAGE)).collect()
    accepted = 0
    for row in got:
        accepted += row.reason is None
        reason, fields = bf.classify(batch[int(row.message_id)])
        assert row.reason == reason, batch[int(row.message_id)]
        if fields is not None:
            assert {k: row[k] for k in bf.SIX} == fields, batch[int(row.message_id)]
