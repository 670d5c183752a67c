"""Jobs over the raw topic: parsing, quarantine and intake audits."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardsift.functions.time import event_time
from cardsift.operators import ingest, sequence, timeline, traffic
from cardsift.schemas import TRANSACTION_FIELDS
from cardsift.sources import intake
from cardsift.sources.tables import read_table
from cardsift.sources.topics import read_topic_stream
from cardsift.sources.workspace import fresh_dir
from cardsift.streaming.counters import dedupe_stream
from cardsift.streaming.sinks import run_to_end


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def messages_topic(tables_dir: str) -> str:
    """The stored messages as a topic path (a glob, so a single file works)."""
    return f"{tables_dir.rstrip('/')}/messages.parque[t]"


def parsed_with_publish_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = ingest.classify_messages(messages(spark, tables_dir))
    return (classified.where(F.col("reason").isNull())
            .select("message_id", "publish_time", *TRANSACTION_FIELDS))


def parse_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-field transactions of every accepted message, repeats kept."""
    return ingest.parse_transactions(messages(spark, tables_dir))


def landed_intake(spark: SparkSession, tables_dir: str) -> str:
    """Parse every stored message once into a new intake folder (see
    ``sources.intake``) and return its path."""
    path = fresh_dir(spark, "intake")
    intake.land(messages(spark, tables_dir), path)
    return path


def reject_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages with the first reason that applies, as written
    to a new quarantine folder."""
    rejected = ingest.rejected(ingest.classify_messages(messages(spark, tables_dir)))
    path = fresh_dir(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def ingest_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish day: arrived, parsed and rejected per reason."""
    return traffic.ingest_counts_by_day(ingest.classify_messages(messages(spark, tables_dir)))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids the broker delivered more than once."""
    return traffic.redelivered_messages(messages(spark, tables_dir))


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each message id, with the stored topic read as a stream
    whose checkpoint remembers the ids already emitted."""
    sink, checkpoint = fresh_dir(spark, "dedupe"), fresh_dir(spark, "dedupe-ckpt")
    query = (dedupe_stream(read_topic_stream(spark, messages_topic(tables_dir))).writeStream
             .format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(sink)


def double_submitted_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose payload was published again under another id."""
    return traffic.double_submitted(messages(spark, tables_dir))


def publish_lag_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of whole hours between transaction and publish time."""
    return traffic.publish_lag_hours(parsed_with_publish_time(spark, tables_dir))


def count_per_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each exact category text among parsed transactions."""
    return traffic.count_per_element(parse_transactions(spark, tables_dir), "category")


def distinct_cards_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cards per publish day."""
    return traffic.distinct_cards_per_day(parsed_with_publish_time(spark, tables_dir))


def amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount quantiles per cleaned category."""
    return traffic.amount_quantiles_by_category(parse_transactions(spark, tables_dir))


def heavy_hitter_cards_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards carrying at least 1% of parsed traffic."""
    return traffic.heavy_hitter_cards(parse_transactions(spark, tables_dir))


def consecutive_card_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds and km since each card's previous transaction."""
    parsed = ingest.parse_transactions(messages(spark, tables_dir)).dropDuplicates(["message_id"])
    t = event_time(F.col("dateTime"))
    usable = parsed.where(t.isNotNull() & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))
    return sequence.consecutive_card_distance(
        usable.select("message_id", F.col("cardNo").alias("cc_number"),
                      t.alias("transaction_time"), "latitude", "longitude"))


def card_spending_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moment at which each card's spending level changed most."""
    parsed = ingest.parse_transactions(messages(spark, tables_dir)).dropDuplicates(["message_id"])
    t = event_time(F.col("dateTime"))
    return timeline.spending_shift(parsed.where(t.isNotNull() & (F.col("amount") >= 1)).select(
        "message_id", F.col("cardNo").alias("cc_number"), F.unix_seconds(t).alias("second"), "amount"))


def reject_reasons_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages per publish hour and reason."""
    return traffic.reject_reasons_by_hour(ingest.classify_messages(messages(spark, tables_dir)))


def impossible_travel_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions too far from the card's previous one for the time between."""
    return traffic.impossible_travel(consecutive_card_distance(spark, tables_dir))

# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above that need no lenient parsing; tests compare each job with it.

REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS copies FROM messages GROUP BY 1 HAVING count(*) > 1
"""

DEDUPE_MESSAGES_SQL = """
SELECT message_id, any_value(publish_time) AS publish_time, any_value(payload) AS payload
FROM messages GROUP BY 1
"""

DOUBLE_SUBMITTED_TRANSACTIONS_SQL = """
WITH ids AS (SELECT DISTINCT message_id, payload FROM messages WHERE payload IS NOT NULL),
     g AS (SELECT payload, min(message_id) AS first_message_id, count(*) AS group_size
           FROM ids GROUP BY payload HAVING count(*) > 1)
SELECT ids.message_id, g.first_message_id, g.group_size FROM ids JOIN g USING (payload)
"""
