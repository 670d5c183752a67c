"""Outside services, replaced by in-process fake clients made up for the test."""

import json

import pytest

from cardsift.operators import clients, pipeline
from cardsift.operators.ingest import parse_transactions
from cardsift.schemas import MESSAGE


def _messages(spark):
    body = {"amount": 10.0, "dateTime": "2025-03-01 10:00:00", "cardNo": "4000000000000001",
            "longitude": 1.0, "latitude": 2.0, "category": "dining"}
    rows = []
    for i, amount in enumerate([10.0, 20.0, 30.0, 40.0, 50.0, 60.0]):
        payload = json.dumps(dict(body, amount=amount)).encode()
        rows.append((f"m{i}", None, bytearray(payload)))
    rows.append(("bad", None, bytearray(b"{")))
    return spark.createDataFrame(rows, MESSAGE)


def make_rule_client():
    # Replies as a rule service might send them: only exact 'true' in any case is valid.
    replies = {10.0: "true", 20.0: "TRUE", 30.0: "true\n", 40.0: "false",
               50.0: "<html>503</html>", 60.0: "True"}

    def call(body):
        return replies[json.loads(body)["amount"]]

    return call


def make_model_client():
    def call(inputs):
        if inputs["amount"] == 60.0:
            raise TimeoutError("model did not answer")
        if inputs["amount"] == 50.0:
            return [("1", 0.1), ("0", 0.9)]
        return [("0", 0.2), ("1", 0.8)] if inputs["amount"] >= 40 else [("0", 0.9), ("1", 0.1)]

    return call


def test_rule_replies_become_validity_flags(spark):
    status = clients.apply_external_rules(parse_transactions(_messages(spark)), make_rule_client)
    got = {r.amount: r.rule_fraud_status for r in status.collect()}
    assert got == {10.0: 1, 20.0: 1, 30.0: 0, 40.0: 0, 50.0: 0, 60.0: 1}


def test_screen_with_services_keeps_failed_calls(spark):
    out = pipeline.screen_with_services(_messages(spark), make_rule_client, make_model_client)
    got = {r.amount: (r.rule_fraud_status, r.ml_fraud_status, r.error is not None, r.route)
           for r in out.collect()}
    assert got == {10.0: (1, 0, False, "genuine"), 20.0: (1, 0, False, "genuine"),
                   30.0: (0, 0, False, "fraud"), 40.0: (0, 1, False, "fraud"),
                   50.0: (0, 0, False, "fraud"), 60.0: (1, None, True, "scoring_error")}
    sticky = pipeline.screen_with_services(_messages(spark), make_rule_client,
                                           make_model_client, mode="sticky")
    assert {r.amount: r.ml_fraud_status for r in sticky.collect()}[50.0] == 1


def test_a_failing_rule_client_fails_the_job(spark):

    def make_broken_client():
        def call(body):
            raise ConnectionError("rule service unreachable")
        return call

    status = clients.apply_external_rules(parse_transactions(_messages(spark)), make_broken_client)
    with pytest.raises(Exception, match="rule service unreachable"):
        status.collect()
