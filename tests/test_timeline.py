"""Time lines of cards against plain Python; cards and amounts are made up for the test."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardsift.operators import timeline
from cardsift.plans import ingest_jobs, stream_jobs
from cardsift.sources import topics
from cardsift.streaming import answers, counters, sinks
from tests.brute_force import classify, event_time


def distinct_messages(spark, tables):
    rows = {r.message_id: r for r in spark.read.parquet(f"{tables}/messages.parquet").collect()}
    for r in rows.values():
        reason, fields = classify(r.payload)
        if reason is None:
            yield r, fields


def bursts(rows, least=5, seconds=600):
    cards = defaultdict(lambda: defaultdict(list))
    for card, t, amount in rows:
        cards[card][t].append(amount)
    found = {}
    for card, times in cards.items():
        before = None
        for t in sorted(times):
            held = [a for s in times if t - seconds < s <= t for a in times[s]]
            if len(held) >= least:
                if before is None or t - before >= seconds:
                    found[card, t] = (len(held), pytest.approx(math.fsum(held)))
                before = t
            else:
                before = None
    return found


def found_bursts(alerts):
    return {(r.cc_number, r.second): (r.transactions, r.total_amount) for r in alerts.withColumn("second", F.unix_seconds("alert_time")).collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_burst_alerts_equal_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = [(f["cardNo"], int(event_time(f["dateTime"]).timestamp()), f["amount"]) for _, f in distinct_messages(spark, tables) if event_time(f["dateTime"])]
    assert found_bursts(stream_jobs.card_burst_alerts(spark, tables)) == bursts(rows)


def test_bursts_across_the_blocks_of_a_busy_card(spark):
    draw = random.Random(2)
    rows = [("hot" if i % 3 else f"c{i % 7}", draw.randrange(40_000), float(draw.randrange(9))) for i in range(2500)]
    rows += [("edge", t, 1.0) for t in (3000, 3599, 3599, 3600, 3600, 4198, 4199, 4200, 7200, 7200, 7200, 7200, 7200)]
    activity = spark.createDataFrame(rows, "cc_number string, second long, amount double").groupBy("cc_number", "second").agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("total_amount"))
    want = bursts(rows)
    assert found_bursts(timeline.burst_alerts(activity)) == want and len(want) > 20
    assert timeline.burst_alerts(activity.limit(0)).count() == 0


def test_burst_counts_survive_a_restart_and_any_order(spark, odd, scratch_dir):
    messages = spark.read.parquet(f"{odd}/messages.parquet").withColumn("part", F.pmod(F.xxhash64("message_id"), F.lit(2)))
    for part in (1, 0):
        messages.where(f"part = {part}").drop("part").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
        running = counters.card_activity(topics.read_topic_stream(spark, f"{scratch_dir}/topic"))
        sinks.run_to_end(counters.run_running_aggregate(running, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", {"availableNow": True}))
    alerts = timeline.burst_alerts(sinks.read_latest(spark, f"{scratch_dir}/out", ["cc_number", "second"], running.schema))
    once = timeline.burst_alerts(counters.card_activity(messages.drop("part")))
    assert found_bursts(alerts) == {k: (n, pytest.approx(x)) for k, (n, x) in found_bursts(once).items()}


def missing_answers(spark, tables, limit=600):
    first, latest = {}, None
    for r in spark.read.parquet(f"{tables}/rule_replies.parquet").collect():
        latest = max(latest or r.replied_at, r.replied_at)
        if r.reply is not None:
            first[r.message_id] = min(first.get(r.message_id, r.replied_at), r.replied_at)
    newest = spark.read.parquet(f"{tables}/messages.parquet").agg(F.max("publish_time")).first()[0]
    found = set()
    for r, fields in distinct_messages(spark, tables):
        due = r.publish_time.timestamp() + limit
        if due < min(latest, newest).timestamp() and not (r.message_id in first and first[r.message_id].timestamp() <= due):
            found.add((r.message_id, r.publish_time, fields["cardNo"], fields["amount"]))
    return found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unanswered_transactions_equal_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    got = [tuple(r) for r in stream_jobs.unanswered_transactions(spark, tables).collect()]
    want = missing_answers(spark, tables)
    assert len(got) == len(set(got)) and set(got) == want and want


def test_late_answers_count_after_a_restart(spark, odd, scratch_dir):
    """Replies may arrive before their messages or long after; the final result is the same."""
    parts = {name: spark.read.parquet(f"{odd}/{name}.parquet").withColumn("part", F.pmod(F.xxhash64("message_id", F.lit(name)), F.lit(2)))
             for name in ("messages", "rule_replies")}
    for part in (0, 1):
        for name, rows in parts.items():
            rows.where(f"part = {part}").drop("part").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}")
        running = answers.answer_times(topics.read_topic_stream(spark, f"{scratch_dir}/messages"),
                                       topics.read_reply_stream(spark, f"{scratch_dir}/rule_replies"))
        sinks.run_to_end(counters.run_running_aggregate(running, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", {"availableNow": True}))
    got = answers.unanswered(sinks.read_latest(spark, f"{scratch_dir}/out", ["message_id"], running.schema)).collect()
    assert sorted(tuple(r) for r in got) == sorted(missing_answers(spark, odd))


def test_nothing_is_judged_before_replies_arrive(spark, odd):
    messages, replies = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("messages", "rule_replies"))
    assert answers.unanswered(answers.answer_times(messages, replies.limit(0))).count() == 0


def shifts(rows):
    cards = defaultdict(list)
    for message, card, t, amount in rows:
        cards[card].append((t, message, math.log(amount), amount))
    found = {}
    for card, held in cards.items():
        held.sort()
        x, n = [h[2] for h in held], len(held)
        if n < 20 or len({h[3] for h in held}) == 1:
            continue
        mean = math.fsum(x) / n
        spread = math.fsum((v - mean) ** 2 for v in x)
        splits = []
        for k in range(5, n - 4):
            a, b = math.fsum(x[:k]) / k, math.fsum(x[k:]) / (n - k)
            splits.append((k * (n - k) / n * (b - a) ** 2 / spread, k, a, b))
        best = max(splits)[0]
        s, k, a, b = next(y for y in splits if y[0] >= best - 1e-9)
        found[card] = (n, held[k][0], pytest.approx(math.exp(a)), pytest.approx(math.exp(b)), pytest.approx(s))
    return found


def found_shifts(df):
    return {r.cc_number: (r.transactions, r.second, r.level_before, r.level_after, r.strength)
            for r in df.withColumn("second", F.unix_seconds("shift_time")).collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_spending_shifts_equal_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = [(r.message_id, f["cardNo"], int(event_time(f["dateTime"]).timestamp()), f["amount"])
            for r, f in distinct_messages(spark, tables) if event_time(f["dateTime"]) and f["amount"] >= 1]
    want = shifts(rows)
    assert found_shifts(ingest_jobs.card_spending_shift(spark, tables)) == want and want


def test_spending_shift_of_ties_and_level_cards(spark):
    rows = [(f"a{i:02}", "tied", 5000 * (i // 2), 10.0 if i % 2 else 20.0) for i in range(40)]
    rows += [(f"b{i:02}", "level", i, 7.0) for i in range(40)] + [(f"c{i:02}", "short", i, 1.0 + i) for i in range(19)]
    rows += [(f"d{i:02}", "taken", 900 * i, 5.0 if i < 30 else 500.0) for i in range(60)]
    df = spark.createDataFrame(rows, "message_id string, cc_number string, second long, amount double")
    got = found_shifts(timeline.spending_shift(df))
    assert got == shifts(rows) and set(got) == {"tied", "taken"} and got["taken"][1] == 27_000


def test_later_verdicts_never_change_a_row(spark, sf001):
    """Adding stored verdicts at or after a transaction's time leaves its row as it was."""
    labeled = spark.read.parquet(f"{sf001}/labeled_transactions.parquet").where("txn_id % 10 = 0")
    status = spark.read.parquet(f"{sf001}/status_history.parquet")
    before = timeline.last_verdict_before(labeled, status)
    last = labeled.groupBy(F.col("cc_num").alias("cc_number")).agg(F.max("unix_time").cast("string").alias("trans_date_and_time"))
    future = last.select("*", F.lit(1).alias("ml_fraud_status"), F.lit(1).alias("rule_fraud_status"))
    after = timeline.last_verdict_before(labeled, status.select(future.columns).unionByName(future))
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
