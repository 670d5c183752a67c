"""Continuous screening of a topic.

One ``foreachBatch`` callback per micro-batch parses and scores each
message once (the batch is persisted), then feeds every output:

* the status table -- every screened row, replay-safe (see
  ``sources.tables.write_batch``);
* the rejects folder -- quarantined messages with their reason,
  replay-safe;
* the verdicts folder -- every accepted message's id, status columns and
  route, replay-safe;
* the fraud and genuine topics -- JSON notifications, appended
  (at-least-once: a replayed batch may repeat messages with the same id).

The table must already exist; it is never created.
"""

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardsift.operators import ingest, pipeline, recovery
from cardsift.schemas import STATUS_COLUMNS, VERDICT
from cardsift.sources.tables import require_replay_safe, write_batch
from cardsift.sources.topics import publish_fraud, publish_genuine, read_topic_stream
from cardsift.streaming.sinks import stream_id_for, write_batch_folder


def _unscored(screened: DataFrame, classified: DataFrame) -> DataFrame:
    """Quarantine rows of the transactions whose scoring failed."""
    failed = screened.where(F.col("route") == "scoring_error").select("message_id")
    payloads = classified.select("message_id", "payload").dropDuplicates(["message_id"])
    return failed.join(payloads, "message_id").withColumn("reason", F.lit("scoring_error"))


def screening_batch_writer(table: str = None, fraud_topic: str = None,
                           genuine_topic: str = None, rejects: str = None,
                           writer_id: str = "", rules=None, scorer=None, services=None,
                           verdicts: str = None, classify=ingest.classify_messages):
    """The ``foreachBatch`` callback writing each configured output.

    ``services``: what to ask instead of ``rules`` and ``scorer``. Either
    factories of a rule client and a model client (see
    ``operators.clients``), or one function that takes the accepted
    transactions as a DataFrame and returns them screened, with ``route``."""

    def screen(classified: DataFrame) -> DataFrame:
        if services is None:
            return pipeline.screen_classified(classified, rules, scorer)
        if callable(services):
            return services(ingest.accepted(classified))
        return pipeline.screen_accepted_with_services(ingest.accepted(classified), *services)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
        # Cached as well, so that the outputs share one scoring of each row.
        screened = screen(classified).persist(StorageLevel.MEMORY_AND_DISK)
        scored = screened.where(F.col("route") != "scoring_error")
        try:
            if table:
                write_batch(scored.select(*STATUS_COLUMNS), table, writer_id, batch_id)
            if rejects:
                quarantined = ingest.rejected(classified)
                if services is not None:  # only outside services can fail to score a row
                    quarantined = quarantined.unionByName(_unscored(screened, classified))
                write_batch_folder(quarantined, rejects, writer_id, batch_id)
            if verdicts:
                write_batch_folder(screened.select(*VERDICT.fieldNames()), verdicts, writer_id, batch_id)
            if fraud_topic:
                publish_fraud(scored, fraud_topic)
            if genuine_topic:
                publish_genuine(scored, genuine_topic)
        finally:
            screened.unpersist()
            classified.unpersist()

    return write


def screen_stream(spark: SparkSession, topic: str, table: str, fraud_topic: str,
                  genuine_topic: str, rejects: str, checkpoint: str,
                  rules=None, scorer=None, trigger: dict = None,
                  max_files_per_trigger: int = None, services=None, verdicts: str = None):
    """Start continuous screening; returns the StreamingQuery.

    ``services`` screens with outside services (see
    ``screening_batch_writer``); a transaction whose model call fails goes to ``rejects`` with
    the reason ``scoring_error``, and nowhere else.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords, e.g.
    ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``."""
    require_replay_safe(spark, table)
    writer = screening_batch_writer(table, fraud_topic, genuine_topic, rejects,
                                    stream_id_for(checkpoint), rules, scorer, services, verdicts)
    source = read_topic_stream(spark, topic, max_files_per_trigger)
    return (source.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


def append_status_stream(spark: SparkSession, topic: str, table: str, checkpoint: str,
                         rules=None, scorer=None, trigger: dict = None,
                         max_files_per_trigger: int = None):
    """Continuously append every screened row to an existing status table."""
    require_replay_safe(spark, table)
    writer = screening_batch_writer(table=table, writer_id=stream_id_for(checkpoint),
                                    rules=rules, scorer=scorer)
    source = read_topic_stream(spark, topic, max_files_per_trigger)
    return (source.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


def utc_micros(value) -> int | None:
    """Epoch microseconds of a datetime or ISO-8601 text; naive values are
    read as UTC, whatever the session time zone. None stays None."""
    if value is None:
        return None
    when = datetime.fromisoformat(value) if isinstance(value, str) else value
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    return round(when.timestamp() * 1_000_000)


def _published_between(messages: DataFrame, start, end) -> DataFrame:
    low, high = utc_micros(start), utc_micros(end)
    if low is not None:
        messages = messages.where(F.col("publish_time") >= F.timestamp_micros(F.lit(low)))
    if high is not None:
        messages = messages.where(F.col("publish_time") < F.timestamp_micros(F.lit(high)))
    return messages


def backfill(messages: DataFrame, table: str, start=None, end=None,
             rules=None, scorer=None) -> str:
    """Screen stored messages with ``start <= publish_time < end`` (either
    bound may be None) and write their status rows to an existing table.

    The write is keyed by the range, so running the same range again
    replaces its rows instead of doubling them. Returns the writer id."""
    require_replay_safe(messages.sparkSession, table)
    writer_id = stream_id_for(f"backfill:{utc_micros(start)}:{utc_micros(end)}")
    screened = pipeline.screen_batch(_published_between(messages, start, end), rules, scorer)
    write_batch(screened.select(*STATUS_COLUMNS), table, writer_id, 0)
    return writer_id


def recover(messages: DataFrame, table: str, fraud_topic: str, genuine_topic: str,
            rejects: str, verdicts: str, start=None, end=None, rules=None, scorer=None) -> str:
    """Repair, screen and deliver the rejected messages of a publish-time range.

    Recovered transactions (see ``operators.recovery``) go to the status table,
    to ``verdicts`` and to the topic of their route; ``rejects`` holds the
    messages that stay quarantined. Running the same range again replaces the
    rows in all three; notifications are repeated with the same message ids.
    Returns the writer id."""
    require_replay_safe(messages.sparkSession, table)
    writer_id = stream_id_for(f"recover:{utc_micros(start)}:{utc_micros(end)}")
    screening_batch_writer(table, fraud_topic, genuine_topic, rejects, writer_id, rules, scorer,
                           verdicts=verdicts, classify=recovery.reclassify_rejected)(
        _published_between(messages, start, end), 0)
    return writer_id
