import math

import pytest
from pyspark.sql import functions as F

from cardsift.operators import ingest
from cardsift.schemas import MESSAGE
from tests import brute_force


# Every payload in this file is made up for the test; the malformed and
# mistyped ones are corrupted on purpose.


def _messages(spark, payloads):
    rows = [(str(i), None, None if p is None else bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE)


def _outcomes(spark, payloads):
    rows = ingest.classify_messages(_messages(spark, payloads)).orderBy(
        F.col("message_id").cast("int")).collect()
    return [(r["reason"], r) for r in rows]


GOOD = (b'{\r\n    "latitude": 82.8,\r\n\t"longitude": 82.8,\r\n    "amount": 9.16,\r\n'
        b'    "dateTime": "1608428547",\r\n\t"cardNo" : "123456789",\r\n'
        b'    "category": "gas_transport",\r\n\t\r\n}')


def test_indented_payload_with_trailing_comma_parses(spark):
    [(reason, row)] = _outcomes(spark, [GOOD])
    assert reason is None
    assert (row.amount, row.dateTime, row.cardNo, row.longitude, row.latitude, row.category) == (
        9.16, "1608428547", "123456789", 82.8, 82.8, "gas_transport")


def test_accepted_edge_cases(spark):
    payloads = [
        b'{"amount":"9.16","dateTime":"x","cardNo":"1","longitude":1,"latitude":2,'
        b'"category":"a ,} b","extra":{"k":[1,2,]},}',
        b'{"amount":501,"dateTime":"","cardNo":"","longitude":-1e2,"latitude":0,"category":""}',
        b'  {"amount":1,"dateTime":"d","cardNo":"c\\"q","longitude":0,"latitude":0,"category":"\\u00e9"}  ',
    ]
    out = _outcomes(spark, payloads)
    assert [r for r, _ in out] == [None, None, None]
    assert out[0][1].amount == 9.16 and out[0][1].category == "a ,} b"
    assert out[1][1].amount == 501.0 and out[1][1].longitude == -100.0
    assert out[2][1].cardNo == 'c"q' and out[2][1].category == "é"


@pytest.mark.parametrize("payload", [
    None, b"", b'{"amount": 1', b"{'amount': 1}", b"[1, 2]", b"plain text",
    b'{"amount":1,"amount":2,"dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"x"}',
    b'{"amount":1,"dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"x"} trailing',
    b'{"amount":1,"dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"x"}}',
    b'{"amount":NaN,"dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"x"}',
    b"null",
])
def test_malformed(spark, payload):
    [(reason, _)] = _outcomes(spark, [payload])
    assert reason == "malformed_json"


@pytest.mark.parametrize("payload", [
    b'{"dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"x"}',
    b'{"amount":1,"dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":null}',
    b'{"Amount":1,"dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"x"}',
    b'{"amount":true,"dateTime":"d","cardNo":"c","longitude":0,"category":"x"}',
])
def test_missing_field(spark, payload):
    [(reason, _)] = _outcomes(spark, [payload])
    assert reason == "missing_field"


@pytest.mark.parametrize("payload", [
    b'{"amount":1,"dateTime":"d","cardNo":4000123412341234,"longitude":0,"latitude":0,"category":"x"}',
    b'{"amount":true,"dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"x"}',
    b'{"amount":"abc","dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"x"}',
    b'{"amount":"NaN","dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"x"}',
    b'{"amount":1e400,"dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"x"}',
    b'{"amount":1,"dateTime":["d"],"cardNo":"c","longitude":0,"latitude":0,"category":"x"}',
])
def test_wrong_type(spark, payload):
    [(reason, _)] = _outcomes(spark, [payload])
    assert reason == "wrong_type"


def test_invalid_utf8_becomes_replacement_character(spark):
    payload = b'{"amount":1,"dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"caf\xc3"}'
    [(reason, row)] = _outcomes(spark, [payload])
    assert reason is None and row.category == "caf�"


def _compare_with_brute_force(spark, tables):
    messages = spark.read.parquet(f"{tables}/messages.parquet")
    got = ingest.classify_messages(messages).select(
        "message_id", "payload", "reason", *brute_force.SIX).toPandas()
    mismatches = []
    for row in got.itertuples(index=False):
        reason, fields = brute_force.classify(row.payload)
        if reason != row.reason:
            mismatches.append((row.message_id, reason, row.reason))
        elif fields is not None:
            for k, v in fields.items():
                g = getattr(row, k)
                if not (g == v or (isinstance(v, float) and math.isclose(g, v, rel_tol=0, abs_tol=0))):
                    mismatches.append((row.message_id, k, v, g))
    return len(got), mismatches


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_brute_force_on_sample_tables(spark, request, which):
    n, mismatches = _compare_with_brute_force(spark, request.getfixturevalue(which))
    assert n > 0
    assert mismatches == []


def test_every_message_lands_in_exactly_one_output(spark, odd):
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    parsed = ingest.parse_transactions(messages).count()
    rejected = ingest.reject_messages(messages).count()
    assert parsed + rejected == messages.count()


def test_partitioning_does_not_change_the_result(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/messages.parquet")
    a = ingest.parse_transactions(messages)
    b = ingest.parse_transactions(messages.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_text_closing_the_wrapper_early_is_malformed(spark):
    body = b'{"amount":1,"dateTime":"d","cardNo":"c","longitude":0,"latitude":0,"category":"x"}'
    [(reason, _)] = _outcomes(spark, [body + b",0]"])
    assert reason == "malformed_json"
