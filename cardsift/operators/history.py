"""Analytics over the status table (stored verdicts of earlier runs).

All of them are hash aggregates with map-side combining, so a card holding
a large share of the rows is pre-aggregated in every task before the
shuffle and never collected into one task.
"""

from pyspark.sql import DataFrame, Window, functions as F

from cardsift.functions.text import category_key
from cardsift.functions.time import event_time, utc_day, utc_hour
from cardsift.operators.outputs import is_fraud, is_genuine, route
from cardsift.operators.rules import example_rules
from cardsift.schemas import STATUS_COLUMNS

# Epoch milliseconds: exactly 13 ASCII digits.
EPOCH_MILLIS = r"^[0-9]{13}\z"


def _verdict_counts():
    return [F.count(F.lit(1)).alias("rows"),
            F.count_if(is_fraud()).alias("fraud"),
            F.count_if(is_genuine()).alias("genuine")]


def daily_route_counts(status: DataFrame) -> DataFrame:
    day = utc_day(event_time(F.col("trans_date_and_time")))
    return status.groupBy(day.alias("day")).agg(*_verdict_counts())


def category_fraud_rate(status: DataFrame) -> DataFrame:
    return (status.groupBy(category_key(F.col("category")).alias("category"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_fraud()).alias("fraud"))
            .withColumn("fraud_rate", F.col("fraud") / F.col("rows")))


def top_fraud_cards(status: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` cards with the most fraud rows; ties by card number.

    Counting is distributed; only the final ``n`` rows are ranked, after a
    per-partition top-n."""
    counts = (status.where(is_fraud()).groupBy("cc_number")
              .agg(F.count(F.lit(1)).alias("fraud_rows")))
    top = counts.orderBy(F.col("fraud_rows").desc(), F.col("cc_number").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("fraud_rows").desc(), F.col("cc_number").asc()))
    return top.select(rank.cast("int").alias("rank"), "cc_number", "fraud_rows")


def card_status_summary(status: DataFrame) -> DataFrame:
    t = event_time(F.col("trans_date_and_time"))
    return (status.groupBy("cc_number")
            .agg(*_verdict_counts(), F.min(t).alias("first_time"), F.max(t).alias("last_time")))


def card_history(status: DataFrame, card_number: str) -> DataFrame:
    """Every stored verdict of one card, matched exactly."""
    return status.where(F.col("cc_number") == F.lit(card_number)).select(*STATUS_COLUMNS)


def repeated_rows(status: DataFrame) -> DataFrame:
    """Distinct rows stored more than once (null equals null)."""
    return (status.groupBy(*STATUS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def fraud_rate_by_hour_of_day(status: DataFrame) -> DataFrame:
    t = event_time(F.col("trans_date_and_time"))
    return (status.where(t.isNotNull())
            .groupBy(utc_hour(t).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_fraud()).alias("fraud"))
            .withColumn("fraud_rate", F.col("fraud") / F.col("rows")))


def curated(status: DataFrame) -> DataFrame:
    """Every stored verdict with typed time and day, cleaned category and
    usable coordinates (else both null), and its route."""
    text = F.col("trans_date_and_time")
    time = F.when(text.rlike(EPOCH_MILLIS), F.timestamp_millis(text.try_cast("bigint"))).otherwise(event_time(text))
    on_earth = example_rules()["coordinates"]
    return status.select(
        time.alias("transaction_time"), utc_day(time).alias("transaction_day"), "cc_number", "amount",
        category_key(F.col("category")).alias("category"),
        F.when(on_earth, F.col("latitude")).alias("latitude"),
        F.when(on_earth, F.col("longitude")).alias("longitude"),
        "ml_fraud_status", "rule_fraud_status", route().alias("route"))


def cards_unseen(parsed_with_time: DataFrame, status: DataFrame) -> DataFrame:
    """Cards on the topic with no stored verdict; both sides are reduced to
    one row per card before the anti join, so a hot card adds no skew."""
    seen = status.select(F.col("cc_number")).distinct()
    per_card = (parsed_with_time.groupBy(F.col("cardNo").alias("cc_number"))
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.min("publish_time").alias("first_publish_time")))
    return per_card.join(seen, "cc_number", "left_anti")
