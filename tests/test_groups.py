"""Groups of linked cards; all cards and frauds are made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cardsift.operators import groups
from cardsift.plans import labeled_jobs
from tests.oracle import assert_same

SCHEMA = "txn_id long, cc_num string, amt double, lat double, longitude double, unix_time long, is_fraud int"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_linked_cards_match_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    # Sums of doubles depend on their order in the last digits.
    found = labeled_jobs.linked_fraud_cards(spark, tables).withColumn("fraud_amount", F.round("fraud_amount", 4))
    assert_same(found, tables, f"SELECT * REPLACE (round(fraud_amount, 4) AS fraud_amount) FROM ({labeled_jobs.LINKED_FRAUD_CARDS_SQL})")


def km(a, b):
    (y1, x1), (y2, x2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_linked_cards_equal_brute_force_at_the_poles_the_date_line_and_in_one_hot_place(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        lat, lon = rng.choice([(89.9, rng.uniform(-180, 180)), (10, rng.choice([-179.9, 179.9])), (48, 2), (-30, rng.uniform(0, 90))])
        rows.append((i, f"c{rng.randrange(300)}", 1.0, lat + rng.uniform(-0.1, 0.1), lon + rng.uniform(-0.1, 0.1), rng.randrange(-10**6, 10**7), 1))
    rows += [(1000 + i, f"hot{i % 50}", 1.0, 0.0, 0.0, 5, 1) for i in range(500)]
    rows += [rows[0], (2000, "c1", 1.0, float("nan"), 0.0, 5, 1), (2001, "genuine", 1.0, 0.0, 0.0, 5, 0), (2002, "alone", 1.0, -80.0, 0.0, 5, 1)]
    valid = [r for r in rows if r[6] == 1 and abs(r[3]) <= 90 and abs(r[4]) <= 180]
    group = {r[1]: r[1] for r in valid}
    for i, a in enumerate(valid):
        for b in valid[:i]:
            if group[a[1]] != group[b[1]] and abs(a[5] - b[5]) <= 86400 and km(a[3:5], b[3:5]) <= 50:
                low, high = sorted((group[a[1]], group[b[1]]))
                group = {c: low if g == high else g for c, g in group.items()}
    sizes = {g: sum(x == g for x in group.values()) for g in group.values()}
    want = {(c, g, sizes[g], len({r[0] for r in valid if r[1] == c})) for c, g in group.items() if sizes[g] > 1}
    got = groups.linked_fraud_cards(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.cc_number, r.group_id, r.group_cards, r.frauds) for r in got} == want and len(got) == len(want)
    assert groups.linked_fraud_cards(spark.createDataFrame([], SCHEMA)).collect() == []
