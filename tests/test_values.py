"""Every column of the screening results, and small cases with known answers."""

import json

import pytest
from pyspark.sql import functions as F

from cardsift.operators import ingest, traffic
from cardsift.plans import ingest_jobs, model_jobs, screening_jobs, stream_jobs
from cardsift.schemas import STATUS_COLUMNS
from tests import brute_force as bf


@pytest.fixture(scope="module")
def expected(spark, odd):
    """By message id: the status columns as the rules state them, and the score."""
    found = {}
    for row in spark.read.parquet(f"{odd}/messages.parquet").collect():
        _, t = bf.classify(None if row.payload is None else bytes(row.payload))
        if t is not None:
            found[row.message_id] = (t["amount"], t["category"], t["longitude"], t["latitude"], t["cardNo"], t["dateTime"],
                                     bf.example_flag(t), int(all(bf.rules(t).values())))
    return found


def test_status_columns_hold_their_own_values(spark, odd, expected):
    assert STATUS_COLUMNS == ["amount", "category", "longitude", "latitude", "cc_number", "trans_date_and_time",
                              "ml_fraud_status", "rule_fraud_status"]
    for job, scored in ((screening_jobs.screen_batch, True), (screening_jobs.score_model, True), (screening_jobs.to_status, False)):
        rows = job(spark, odd).select("message_id", *STATUS_COLUMNS).collect()
        assert {r[0] for r in rows} == set(expected)
        for r in rows:
            want = expected[r[0]]
            assert tuple(r[1:]) == (want if scored else (*want[:6], 0, want[7]))


def test_score_is_on_the_side_of_the_flag(spark, odd):
    rows = screening_jobs.score_model(spark, odd).select("score", "ml_fraud_status").collect()
    assert rows and all(0 <= r.score <= 1 and (r.score > 0.5) == (r.ml_fraud_status == 1) for r in rows)


def test_notifications_hold_the_status_columns(spark, odd, expected):
    for job, is_fraud in ((stream_jobs.publish_fraud, True), (stream_jobs.publish_genuine, False)):
        rows = job(spark, odd).collect()
        assert rows
        for r in rows:
            text = r["payload"] if "payload" in r.asDict() else r["text"]
            body = json.loads(bytes(text).decode() if not isinstance(text, str) else text)
            assert (body["ml_fraud_status"] == 1 or body["rule_fraud_status"] == 0) == is_fraud
            assert any(body["longitude"] == w[2] and body["latitude"] == w[3] and body["cc_number"] == w[4] for w in expected.values())


@pytest.mark.parametrize("tail", [b",0]}", b',0]{"a":1}', b"]", b',"x"]'])
def test_texts_that_close_the_parse_wrapper_are_malformed(spark, tail):
    good = b'{"amount":1,"dateTime":"x","cardNo":"1","latitude":1,"longitude":1,"category":"c"}'
    rows = spark.createDataFrame([("a", bytearray(good)), ("b", bytearray(good + tail))], "message_id string, payload binary")
    assert {r.message_id: r.reason for r in ingest.classify_messages(rows).collect()} == {"a": None, "b": "malformed_json"}


def test_short_fast_moves_are_alerts(spark):
    moves = spark.createDataFrame([(0.9, 1), (0.8, 2), (0.9, 0), (1.0, 0), (0.1, 1), (None, None)],
                                  "km_from_previous double, seconds_since_previous long")
    got = traffic.impossible_travel(moves).collect()
    assert sorted((r.km_from_previous, r.seconds_since_previous) for r in got) == [(0.8, 2), (0.9, 1), (1.0, 0)]


def test_jobs_accept_an_empty_topic(spark, odd, scratch_dir):
    spark.read.parquet(f"{odd}/messages.parquet").limit(0).write.parquet(f"{scratch_dir}/messages.parquet")
    for job in (screening_jobs.screen_batch, ingest_jobs.reject_messages, ingest_jobs.dedupe_messages,
                stream_jobs.route_counts_by_publish_hour, stream_jobs.card_hourly_velocity):
        full = job(spark, odd)
        empty = job(spark, scratch_dir)
        assert empty.columns == full.columns and empty.count() == 0


def test_held_out_labels_leave_the_training_rows_unchanged(spark, odd, scratch_dir):
    labeled = spark.read.parquet(f"{odd}/labeled_transactions.parquet")
    labeled.withColumn("is_fraud", F.when(F.col("txn_id") % 7 == 0, 1 - F.col("is_fraud")).otherwise(F.col("is_fraud"))).write.parquet(
        f"{scratch_dir}/labeled_transactions.parquet")
    a, b = (model_jobs._split(spark, tables)[0].select("txn_id", "label", "weight") for tables in (odd, scratch_dir))
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0 < a.count()
