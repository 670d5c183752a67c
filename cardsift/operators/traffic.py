"""Analytics over the raw topic and its parsed transactions."""

from pyspark.sql import DataFrame, functions as F

from cardsift.functions.text import category_key
from cardsift.functions.time import event_time, utc_day, utc_hour_start, whole_hours_between
from cardsift.schemas import REJECT_REASONS


def ingest_counts_by_day(classified: DataFrame) -> DataFrame:
    """Per UTC publish day: messages, parsed and one count per reject reason."""
    reason = F.col("reason")
    return (classified.groupBy(utc_day(F.col("publish_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(reason.isNull()).alias("parsed"),
                 *[F.count_if(reason == r).alias(r) for r in REJECT_REASONS]))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Ids that occur in more than one row, with the number of copies."""
    return (messages.groupBy("message_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per message id; rows sharing an id are identical copies."""
    return messages.dropDuplicates(["message_id"])


#: Parts that the ids of one payload are dealt into for a join.
JOIN_PARTS = 16


def double_submitted(messages: DataFrame) -> DataFrame:
    """Ids whose payload bytes equal those of another id.

    Payloads are compared through their SHA-256 digest and byte length, so
    only ids and 40-byte keys are shuffled, never the payloads; redelivered
    copies of one id count once."""
    ids = (messages.where(F.col("payload").isNotNull())
           .select("message_id",
                   F.sha2(F.col("payload"), 256).alias("_digest"),
                   F.length("payload").alias("_bytes"))
           .distinct())
    groups = (ids.groupBy("_digest", "_bytes")
              .agg(F.min("message_id").alias("first_message_id"),
                   F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    # One payload may hold many ids, so each group is joined in parts.
    parts = F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))
    return (ids.withColumn("_part", F.pmod(F.xxhash64("message_id"), F.lit(JOIN_PARTS)).cast("int"))
            .join(groups.withColumn("_part", F.explode(parts)), ["_digest", "_bytes", "_part"])
            .select("message_id", "first_message_id", "group_size"))


def publish_lag_hours(parsed_with_time: DataFrame) -> DataFrame:
    """Histogram of whole hours from transaction time to publish time."""
    t = event_time(F.col("dateTime"))
    return (parsed_with_time.where(t.isNotNull())
            .groupBy(whole_hours_between(t, F.col("publish_time")).alias("lag_hours"))
            .agg(F.count(F.lit(1)).alias("rows")))


def count_per_element(df: DataFrame, column: str) -> DataFrame:
    """Occurrences of each exact value of ``column``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def distinct_cards_per_day(parsed_with_time: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards per UTC publish day (HyperLogLog++)."""
    return (parsed_with_time.groupBy(utc_day(F.col("publish_time")).alias("day"))
            .agg(F.approx_count_distinct("cardNo", rsd).alias("cards")))


def amount_quantiles_by_category(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 amount per cleaned category; rank error is
    at most 1/accuracy of the group size."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (parsed.groupBy(category_key(F.col("category"), "").alias("category"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("category", "rows",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_hitter_cards(parsed: DataFrame, share: float = 0.01) -> DataFrame:
    """Cards holding at least ``share`` of all parsed rows, with exact counts.

    Counting is a partial-then-final hash aggregate, so a hot card is
    combined map-side and never lands whole in one task."""
    per_card = parsed.groupBy(F.col("cardNo").alias("cc_number")).agg(
        F.count(F.lit(1)).alias("rows"))
    # The total comes from the per-card counts, so the subquery reuses their
    # shuffle output instead of parsing the messages a second time.
    total = per_card.select(F.sum("rows")).scalar()
    return per_card.where(F.col("rows") >= F.lit(share) * total)


def reject_reasons_by_hour(classified: DataFrame) -> DataFrame:
    """Quarantined messages per UTC publish hour and reason."""
    return (classified.where(F.col("reason").isNotNull())
            .groupBy(utc_hour_start(F.col("publish_time")).alias("hour_start"), "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def impossible_travel(distances: DataFrame, max_kmh: float = 900.0,
                      min_km: float = 1.0) -> DataFrame:
    """Rows of ``sequence.consecutive_card_distance`` whose implied speed
    from the card's previous transaction exceeds ``max_kmh``; a move of at
    least ``min_km`` within the same second counts as infinitely fast."""
    km, sec = F.col("km_from_previous"), F.col("seconds_since_previous")
    speed = F.when(sec > 0, km / (sec / 3600.0))
    too_fast = (speed > max_kmh) | ((sec == 0) & (km >= min_km))
    return distances.where(too_fast).withColumn("speed_kmh", speed)
