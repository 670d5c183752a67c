"""The screening chain and the parse-dependent jobs against a row-by-row
Python statement of the same semantics."""

import collections
import json
import math
import re
from datetime import timezone

import duckdb
import pytest

from cardsift.operators import outputs, rules, scoring
from cardsift.plans import ingest_jobs as I, reply_jobs as R, screening_jobs as S
from cardsift.schemas import STATUS
from tests import brute_force as bf

RULES = ["amount_limit", "amount_minimum", "card_format", "coordinates", "time_readable"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def sample(request):
    tables = request.getfixturevalue(request.param)
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT message_id, publish_time, payload FROM '{tables}/messages.parquet'").fetchall()
    parsed = []
    reasons = []
    for mid, pub, payload in rows:
        reason, t = bf.classify(payload)
        reasons.append((mid, pub, reason))
        if t is not None:
            checks = bf.rules(t)
            valid = int(all(checks.values()))
            parsed.append(dict(t, message_id=mid, publish_time=pub, checks=checks,
                               rule=valid, ml=bf.example_flag(t)))
    return tables, parsed, reasons


def _route(rule, ml):
    return "genuine" if (ml == 0 and rule == 1) else "fraud"


def test_apply_rules(spark, sample):
    tables, parsed, _ = sample
    got = collections.Counter(tuple(r) for r in S.apply_rules(spark, tables).collect())
    want = collections.Counter(
        (p["message_id"], *[p["checks"][k] for k in RULES], p["rule"]) for p in parsed)
    assert got == want


def test_score_model_and_routes(spark, sample):
    tables, parsed, _ = sample
    got = collections.Counter(
        (r.message_id, r.ml_fraud_status, r.rule_fraud_status, r.route)
        for r in S.screen_batch(spark, tables).collect())
    want = collections.Counter(
        (p["message_id"], p["ml"], p["rule"], _route(p["rule"], p["ml"])) for p in parsed)
    assert got == want


def test_route_counts(spark, sample):
    tables, parsed, _ = sample
    got = {(r.rule_fraud_status, r.ml_fraud_status): (r.route, r.rows)
           for r in S.route_counts(spark, tables).collect()}
    counts = collections.Counter((p["rule"], p["ml"]) for p in parsed)
    want = {k: (_route(*k), n) for k, n in counts.items()}
    assert got == want


def test_fraud_and_genuine_partition_the_screened_rows(spark, sample):
    tables, parsed, _ = sample
    fraud = S.filter_fraud(spark, tables)
    genuine = S.filter_genuine(spark, tables)
    both = fraud.unionByName(genuine)
    screened = S.score_model(spark, tables).drop("score")
    assert both.exceptAll(screened).count() == 0 and screened.exceptAll(both).count() == 0


def test_flagged_with_reasons(spark, sample):
    tables, parsed, _ = sample
    got = collections.Counter(
        (r.message_id, tuple(r.failed_rules), r.model_flagged)
        for r in S.flagged_with_reasons(spark, tables).collect())
    want = collections.Counter(
        (p["message_id"], tuple(k for k in RULES if not p["checks"][k]), p["ml"] == 1)
        for p in parsed if p["ml"] == 1 or p["rule"] == 0)
    assert got == want
    assert all(f or m for (_, f, m) in got)


def test_rule_failure_counts(spark, sample):
    tables, parsed, _ = sample
    got = {r.rule: r.failures for r in S.rule_failure_counts(spark, tables).collect()}
    assert got == {k: sum(1 for p in parsed if not p["checks"][k]) for k in RULES}


def test_count_per_element(spark, sample):
    tables, parsed, _ = sample
    got = {r.category: r["count"] for r in I.count_per_element(spark, tables).collect()}
    assert got == dict(collections.Counter(p["category"] for p in parsed))


def test_ingest_counts_by_day(spark, sample):
    tables, _, reasons = sample
    got = {r.day: tuple(r)[1:] for r in I.ingest_counts_by_day(spark, tables).collect()}
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    order = [None, "malformed_json", "missing_field", "wrong_type"]
    for _, pub, reason in reasons:
        w = want[pub.astimezone(timezone.utc).date()]
        w[0] += 1
        w[1 + order.index(reason)] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_publish_lag_hours(spark, sample):
    tables, parsed, _ = sample
    got = {r.lag_hours: r.rows for r in I.publish_lag_hours(spark, tables).collect()}
    want = collections.Counter()
    for p in parsed:
        t = bf.event_time(p["dateTime"])
        if t is not None:
            want[math.floor((p["publish_time"] - t).total_seconds() / 3600)] += 1
    assert got == dict(want)


def test_transactions_to_json_round_trips(spark, sample):
    tables, parsed, _ = sample
    by_id = {p["message_id"]: p for p in parsed}
    for r in S.transactions_to_json(spark, tables).collect():
        reason, t = bf.classify(r.value.encode("utf-8"))
        assert reason is None
        assert list(json.loads(r.value).keys()) == bf.SIX
        assert t == {k: by_id[r.message_id][k] for k in bf.SIX}


def test_status_to_json_matches_declared_order(spark, sample):
    tables, parsed, _ = sample
    values = S.status_to_json(spark, tables).limit(200).collect()
    for r in values:
        assert list(json.loads(r.value).keys()) == [f.name for f in STATUS.fields]
        outside_strings = re.sub(r'"(?:[^"\\]|\\.)*"', '""', r.value)
        assert not re.search(r"\s", outside_strings)


def test_status_json_golden_string(spark):
    row = (12.5, "dining", -87.6, 41.8, "4000000000000002", "2025-03-01 10:00:00", 1, 0)
    df = spark.createDataFrame([("m", *row)], "message_id string, " + STATUS.simpleString()[7:-1].replace(":", " "))
    [r] = outputs.status_to_json(df).collect()
    assert r.value == ('{"amount":12.5,"category":"dining","longitude":-87.6,"latitude":41.8,'
                       '"cc_number":"4000000000000002","trans_date_and_time":"2025-03-01 10:00:00",'
                       '"ml_fraud_status":1,"rule_fraud_status":0}')


def test_status_json_keeps_nulls(spark):
    df = spark.createDataFrame([("m", 1.0, None, 0.0, 0.0, "c", "t", 0, 1)],
                               "message_id string, " + STATUS.simpleString()[7:-1].replace(":", " "))
    [r] = outputs.status_to_json(df).collect()
    assert '"category":null' in r.value


def test_reply_replay_and_coverage(spark, sample):
    tables, parsed, _ = sample
    con = duckdb.connect()
    rule_rows = con.execute(f"SELECT message_id, replied_at, reply FROM '{tables}/rule_replies.parquet'").fetchall()
    model_rows = con.execute(
        f"SELECT message_id, predicted_at, predictions FROM '{tables}/model_replies.parquet'").fetchall()
    rule_by = collections.defaultdict(list)
    for mid, at, reply in rule_rows:
        rule_by[mid].append((at, 1 if (reply is not None and reply.lower() == "true") else 0))
    model_by = collections.defaultdict(list)
    for mid, at, preds in model_rows:
        if preds is not None:
            model_by[mid].append((at, bf.fold(preds, "sticky")[0]))
    ids = {p["message_id"]: p for p in parsed}

    want = {}
    for mid, p in ids.items():
        if rule_by[mid] and model_by[mid]:
            last = max(a for a, _ in rule_by[mid])
            rule = min(f for a, f in rule_by[mid] if a == last)
            mlast = max(a for a, _ in model_by[mid])
            ml = max(f for a, f in model_by[mid] if a == mlast)
            want[mid] = (p["amount"], p["category"], p["longitude"], p["latitude"], p["cardNo"],
                         p["dateTime"], ml, rule, _route(rule, ml))
    got = {r.message_id: tuple(r)[1:] for r in R.replay_recorded_verdicts(spark, tables).collect()}
    assert got == want

    cov = {r.message_id: (r.rule_replies, r.model_replies)
           for r in R.reply_coverage(spark, tables).collect()}
    assert cov == {m: (len(rule_by[m]), len(model_by[m])) for m in ids}

    agree = collections.Counter()
    for mid, p in ids.items():
        if rule_by[mid]:
            last = max(a for a, _ in rule_by[mid])
            agree[(p["rule"], min(f for a, f in rule_by[mid] if a == last))] += 1
    got_agree = {(r.example_flag, r.service_flag): r.messages
                 for r in R.example_rules_vs_service(spark, tables).collect()}
    assert got_agree == dict(agree)


def test_cards_unseen_in_history(spark, sample):
    from cardsift.plans import history_jobs as H
    tables, parsed, _ = sample
    con = duckdb.connect()
    seen = {r[0] for r in con.execute(f"SELECT cc_number FROM '{tables}/status_history.parquet'").fetchall()}
    want = {}
    for p in parsed:
        if p["cardNo"] not in seen:
            n, first = want.get(p["cardNo"], (0, p["publish_time"]))
            want[p["cardNo"]] = (n + 1, min(first, p["publish_time"]))
    got = {r.cc_number: (r.messages, r.first_publish_time.replace(tzinfo=timezone.utc))
           for r in H.cards_unseen_in_history(spark, tables).collect()}
    assert got == want


def test_approximate_traffic_jobs_are_within_bounds(spark, sample):
    tables, parsed, _ = sample
    n = len(parsed)
    per_card = collections.Counter(p["cardNo"] for p in parsed)
    hh = {r.cc_number: r.rows for r in I.heavy_hitter_cards_approx(spark, tables).collect()}
    for card, c in per_card.items():
        if c >= 0.01 * n:
            assert card in hh
        if c < 0.009 * n:
            assert card not in hh
    for card, est in hh.items():
        assert per_card[card] <= est <= per_card[card] + 0.001 * n

    days = collections.defaultdict(set)
    for p in parsed:
        days[p["publish_time"].astimezone(timezone.utc).date()].add(p["cardNo"])
    got = {r.day: r.cards for r in I.distinct_cards_per_day_approx(spark, tables).collect()}
    assert set(got) == set(days)
    for d, cards in days.items():
        assert abs(got[d] - len(cards)) <= 0.05 * len(cards)

    groups = collections.defaultdict(list)
    for p in parsed:
        key = bf_category_key(p["category"])
        groups[key].append(p["amount"])
    for r in I.amount_quantiles_by_category(spark, tables).collect():
        values = sorted(groups[r.category])
        assert r.rows == len(values)
        for q, got_v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got_v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * len(values) + 1e-9


def bf_category_key(text):
    return text.strip(bf.UNICODE_SPACE).lower()


def test_rule_edge_cases(spark):
    # Transactions made up for the test, including malformed card and time text.
    rows = [("a", 500.0, "2025-03-01 10:00:00", "123456789", 0.0, 0.0, "x"),
            ("b", 500.01, "2025-03-01 10:00:00", "123456789", 0.0, 0.0, "x"),
            ("c", 5.0, "1608428547", "1234 5678 9012", 0.0, 0.0, "x"),
            ("d", 5.0, "2025-02-30", "123456789", 0.0, 0.0, "x"),
            ("e", 5.0, "2025-03-01T10:00:00Z", "1234567890\n", 0.0, 0.0, "x"),
            ("f", 0.5, "unknown", "123456789", 95.0, -181.0, None)]
    df = spark.createDataFrame(rows, "message_id string, amount double, dateTime string, "
                                     "cardNo string, longitude double, latitude double, category string")
    got = {r.message_id: tuple(r)[1:] for r in rules.apply_rules(df).collect()}
    assert got["a"] == (True, True, True, True, True, 1)
    assert got["b"][0] is False and got["b"][-1] == 0
    assert got["c"][2] is False and got["c"][4] is True
    assert got["d"][4] is False
    assert got["e"][2] is False and got["e"][4] is True
    assert got["f"] == (True, False, True, False, False, 0)


def test_example_scorer_night_fuel_bonus(spark):
    rows = [("n", 1.0, "fuel_station", 0.0, 0.0, "c", "2020-06-21 03:59:46", 0, 1),
            ("d", 1.0, "fuel_station", 0.0, 0.0, "c", "2020-06-21 04:00:00", 0, 1),
            ("u", 1.0, "fuel_station", 0.0, 0.0, "c", "unknown", 0, 1),
            ("h", 977.01, "shopping_net", 0.0, 0.0, "c", "1608428547", 0, 0)]
    df = spark.createDataFrame(rows, "message_id string, " + STATUS.simpleString()[7:-1].replace(":", " "))
    got = {r.message_id: r.ml_fraud_status for r in scoring.score_model(df).collect()}
    assert got == {"n": 1, "d": 0, "u": 0, "h": 1}


def test_reject_reasons_by_hour(spark, sample):
    tables, _, reasons = sample
    want = collections.Counter()
    for _, pub, reason in reasons:
        if reason is not None:
            hour = pub.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
            want[(hour, reason)] += 1
    got = {(r.hour_start, r.reason): r.messages for r in I.reject_reasons_by_hour(spark, tables).collect()}
    assert got == dict(want)


def test_reject_messages_job_writes_the_quarantine(spark, sample):
    tables, _, reasons = sample
    got = collections.Counter((r.message_id, r.reason) for r in I.reject_messages(spark, tables).collect())
    want = collections.Counter((mid, reason) for mid, _, reason in reasons if reason is not None)
    assert got == want


def test_table_rows_and_model_inputs_keep_names_order_and_values(spark):
    # A screened row made up for the test, with its columns in another order.
    row = {"rule_fraud_status": 1, "message_id": "m", "category": None, "amount": 12.5, "score": 0.1, "latitude": -1.5,
           "trans_date_and_time": " x ", "longitude": 2.25, "cc_number": "0042", "ml_fraud_status": 0, "route": "genuine"}
    screened = spark.createDataFrame([tuple(row.values())], "rule_fraud_status int, message_id string, category string, amount double, "
                                     "score double, latitude double, trans_date_and_time string, longitude double, cc_number string, "
                                     "ml_fraud_status int, route string")
    expected = {outputs.to_table_rows: ["amount", "category", "longitude", "latitude", "cc_number", "trans_date_and_time",
                                        "ml_fraud_status", "rule_fraud_status"],
                scoring.model_features: ["message_id", "trans_date_and_time", "cc_number", "category", "amount", "latitude", "longitude"]}
    for shape, names in expected.items():
        found = shape(screened)
        assert found.columns == names
        assert tuple(found.first()) == tuple(row[name] for name in names)
