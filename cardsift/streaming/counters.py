"""Running counts over the topic read as a stream.

No watermark is set: every row counts in its own hour however late it
arrives, so aggregation state is kept for every key. Counting is a partial
then final aggregate, so a hot card is combined map-side in every task.
For long-running jobs use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from pyspark.sql import DataFrame, functions as F

from cardsift.functions.time import event_time, utc_hour_start
from cardsift.operators import ingest, pipeline
from cardsift.streaming.sinks import stream_id_for, write_batch_folder


def route_counts_by_hour(messages: DataFrame, rules=None, scorer=None) -> DataFrame:
    """Per UTC publish hour: messages, rejected, fraud and genuine counts.
    Works on a stream (running aggregate) or on a table."""
    rows = pipeline.routed(ingest.classify_messages(messages), rules, scorer)
    r = F.col("route")
    return (rows.groupBy(utc_hour_start(F.col("publish_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(r == "rejected").alias("rejected"),
                 F.count_if(r == "fraud").alias("fraud"),
                 F.count_if(r == "genuine").alias("genuine")))


def dedupe_stream(messages: DataFrame) -> DataFrame:
    """One row per message id across micro-batches and restarts. Every id is
    kept in the checkpoint's state, so a first copy counts however late it is."""
    return messages.dropDuplicates(["message_id"])


def card_hourly_velocity(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per (card text, UTC transaction hour): transactions and total amount
    of parsed messages with a readable time, one copy per message id.

    The totals keep every hour, since a late transaction still counts in its own."""
    source = dedupe_stream(messages) if deduplicate else messages
    parsed = ingest.parse_transactions(source)
    t = event_time(F.col("dateTime"))
    return (parsed.where(t.isNotNull())
            .groupBy(F.col("cardNo").alias("cc_number"), utc_hour_start(t).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount")))


def card_activity(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Per (card text, second of the transaction): transactions and total amount,
    as ``card_hourly_velocity`` counts them. See ``operators.timeline.burst_alerts``."""
    parsed = ingest.parse_transactions(dedupe_stream(messages) if deduplicate else messages)
    t = event_time(F.col("dateTime"))
    return (parsed.where(t.isNotNull())
            .groupBy(F.col("cardNo").alias("cc_number"), F.unix_seconds(t).alias("second"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount")))


def run_running_aggregate(aggregate: DataFrame, path: str, checkpoint: str,
                          trigger: dict = None):
    """Run a streaming aggregate in update mode; each micro-batch's changed
    rows go to ``path`` keyed by batch id (replay-safe). Read the current
    result with ``streaming.sinks.read_latest``."""
    writer_id = stream_id_for(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, path, writer_id, batch_id)

    return (aggregate.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())
