import random

import pandas as pd
from pyspark.sql import functions as F

from cardsift.operators import sequence


def _brute_force(rows):
    df = pd.DataFrame(rows, columns=["message_id", "cc_number", "t", "lat", "lon"])
    df = df.sort_values(["cc_number", "t", "message_id"])
    g = df.groupby("cc_number")
    df["prev_t"] = g["t"].shift(1)
    return {r.message_id: (None if pd.isna(r.prev_t) else int(r.t - r.prev_t)) for r in df.itertuples()}


def test_previous_transaction_with_a_hot_card_spread_over_partitions(spark):
    # Transactions made up for the test.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One card in about a third of the rows, equal times to exercise ties.
        card = "4871039266251180" if i % 3 == 0 else f"4000{rnd.randint(0, 40):012d}"
        t = 1_740_000_000 + rnd.randint(0, 500) * 60
        rows.append((f"m{i:05d}", card, t, rnd.uniform(-80, 80), rnd.uniform(-170, 170)))
    df = spark.createDataFrame(rows, "message_id string, cc_number string, t long, "
                                     "latitude double, longitude double")
    df = df.withColumn("transaction_time", F.timestamp_seconds("t"))
    out = sequence.consecutive_card_distance(df, partitions=16)
    got = {r.message_id: r.seconds_since_previous for r in out.collect()}
    assert got == _brute_force(rows)
    firsts = out.where("seconds_since_previous IS NULL")
    assert firsts.where("km_from_previous IS NOT NULL").count() == 0
    assert firsts.count() == len({r[1] for r in rows})


def test_empty_input(spark):
    df = spark.createDataFrame([], "message_id string, cc_number string, transaction_time timestamp, "
                                   "latitude double, longitude double")
    assert sequence.consecutive_card_distance(df, partitions=4).count() == 0


def test_impossible_travel_flags_fast_moves_only(spark):
    from cardsift.operators import traffic
    # Distances made up for the test.
    rows = [("a", "c1", 3600, 500.0), ("b", "c1", 3600, 1000.0), ("c", "c1", 0, 5.0),
            ("d", "c1", 0, 0.2), ("e", "c1", None, None)]
    df = spark.createDataFrame(rows, "message_id string, cc_number string, "
                                     "seconds_since_previous long, km_from_previous double")
    got = {r.message_id: r.speed_kmh for r in traffic.impossible_travel(df).collect()}
    assert got == {"b": 1000.0, "c": None}
