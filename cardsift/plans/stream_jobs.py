"""Jobs that read the stored topic as a stream or write topics and folders.

Each job runs its stream to the end of the available input (an
``availableNow`` trigger) into fresh folders under the session's checkpoint
folder, then returns what was written.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import outputs, timeline
from cardsift.plans import screening_jobs
from cardsift.plans.ingest_jobs import messages_topic
from cardsift.sources import topics
from cardsift.sources.tables import read_table
from cardsift.sources.workspace import fresh_dir
from cardsift.streaming import answers, counters, sinks
from cardsift.streaming import topics as stream_topics

_RUN_ONCE = {"availableNow": True}


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message, read as a stream, as delivered to a sink."""
    sink, checkpoint = fresh_dir(spark, "topic-copy"), fresh_dir(spark, "topic-copy-ckpt")
    sinks.run_to_end(stream_topics.copy_topic(spark, messages_topic(tables_dir), sink, checkpoint))
    return stream_topics.delivered(spark, sink)


def drain_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First drain of a new subscription to the stored topic."""
    sink, checkpoint = fresh_dir(spark, "drain"), fresh_dir(spark, "drain-ckpt")
    stream_topics.drain_subscription(spark, messages_topic(tables_dir), checkpoint, sink)
    return stream_topics.delivered(spark, sink)


def route_counts_by_publish_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running hourly intake, reject, fraud and genuine counts."""
    path, checkpoint = fresh_dir(spark, "hourly-routes"), fresh_dir(spark, "hourly-routes-ckpt")
    stream = topics.read_topic_stream(spark, messages_topic(tables_dir))
    running = counters.route_counts_by_hour(stream)
    sinks.run_to_end(counters.run_running_aggregate(running, path, checkpoint, _RUN_ONCE))
    return sinks.read_latest(spark, path, ["hour_start"], running.schema)


def card_hourly_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-card hourly transaction counts and amounts."""
    path, checkpoint = fresh_dir(spark, "velocity"), fresh_dir(spark, "velocity-ckpt")
    stream = topics.read_topic_stream(spark, messages_topic(tables_dir))
    running = counters.card_hourly_velocity(stream)
    sinks.run_to_end(counters.run_running_aggregate(running, path, checkpoint, _RUN_ONCE))
    return sinks.read_latest(spark, path, ["cc_number", "hour_start"], running.schema)


def card_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert for each time that a card is suddenly used many times within minutes."""
    path, checkpoint = fresh_dir(spark, "activity"), fresh_dir(spark, "activity-ckpt")
    running = counters.card_activity(topics.read_topic_stream(spark, messages_topic(tables_dir)))
    sinks.run_to_end(counters.run_running_aggregate(running, path, checkpoint, _RUN_ONCE))
    return timeline.burst_alerts(sinks.read_latest(spark, path, ["cc_number", "second"], running.schema))


def unanswered_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that the rule service has not answered within ten minutes."""
    path, checkpoint = fresh_dir(spark, "answers"), fresh_dir(spark, "answers-ckpt")
    replies = topics.read_reply_stream(spark, f"{tables_dir.rstrip('/')}/rule_replies.parque[t]")
    running = answers.answer_times(topics.read_topic_stream(spark, messages_topic(tables_dir)), replies)
    sinks.run_to_end(counters.run_running_aggregate(running, path, checkpoint, _RUN_ONCE))
    return answers.unanswered(sinks.read_latest(spark, path, ["message_id"], running.schema))


def publish_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud notifications published to a new fraud topic."""
    topic = fresh_dir(spark, "fraud-topic")
    topics.publish_fraud(screening_jobs.score_model(spark, tables_dir), topic)
    return topics.read_topic(spark, topic).select("message_id", "payload")


def publish_genuine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genuine notifications published to a new status topic."""
    topic = fresh_dir(spark, "genuine-topic")
    topics.publish_genuine(screening_jobs.score_model(spark, tables_dir), topic)
    return topics.read_topic(spark, topic).select("message_id", "payload")


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored status row published as JSON text with a new id."""
    status = read_table(spark, tables_dir, "status_history")
    topic = fresh_dir(spark, "topic")
    topics.publish_messages(status.select(outputs.status_json(status).alias("text")), topic)
    return topics.read_topic(spark, topic).select("message_id", "payload")
