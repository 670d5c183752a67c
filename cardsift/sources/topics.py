"""Topics as folders of Parquet message files.

A topic holds rows of ``message_id STRING, publish_time TIMESTAMP, payload
BINARY``. Publishing appends files and never rewrites earlier ones, so a
streaming reader of the topic sees each file once; a publish retried after a
failure may repeat messages, which keep their ``message_id``. Payloads are
binary because they may contain any text, including newlines.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardsift.functions.text import decode_utf8
from cardsift.operators.outputs import filter_fraud, filter_genuine, status_json
from cardsift.schemas import MESSAGE, RULE_REPLY


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """All messages of a topic as a bounded DataFrame (fixed schema)."""
    return spark.read.schema(MESSAGE).parquet(topic)


def read_topic_stream(spark: SparkSession, topic: str,
                      max_files_per_trigger: int = None) -> DataFrame:
    """The topic as an unbounded DataFrame with a fixed schema; ``topic`` is
    a folder or a glob of message files."""
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic)


def read_reply_stream(spark: SparkSession, replies: str, max_files_per_trigger: int = None) -> DataFrame:
    """Recorded rule-service replies as an unbounded DataFrame; ``replies`` is
    a folder or a glob of Parquet files."""
    reader = spark.readStream.schema(RULE_REPLY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(replies)


def as_messages(df: DataFrame, text: Column, message_id: Column = None) -> DataFrame:
    """Topic rows for ``text``: UTF-8 bytes, unchanged, with the given id or
    a new one unique within the topic.

    New ids join a random per-call prefix with Spark's monotonically
    increasing row id, so a retried task recreates the same ids."""
    if message_id is None:
        message_id = F.concat(F.lit(uuid.uuid4().hex + "-"),
                              F.monotonically_increasing_id().cast("string"))
    return df.select(message_id.cast("string").alias("message_id"),
                     F.current_timestamp().alias("publish_time"),
                     F.encode(text, "UTF-8").alias("payload"))


def append_messages(messages: DataFrame, topic: str) -> None:
    """Append topic rows to a topic folder; earlier files stay."""
    messages.select(*MESSAGE.fieldNames()).write.mode("append").parquet(topic)


def publish_messages(df: DataFrame, topic: str, text_col: str = "text",
                     id_col: str = None) -> None:
    """Publish each row's text as one message in bulk."""
    ident = F.col(id_col) if id_col else None
    append_messages(as_messages(df, F.col(text_col), ident), topic)


def decoded(messages: DataFrame) -> DataFrame:
    """message_id and the payload decoded as UTF-8 text."""
    return messages.select("message_id", decode_utf8(F.col("payload")).alias("text"))


def publish_status(status: DataFrame, topic: str) -> None:
    """Publish screened rows as notifications: the source ``message_id`` and
    the compact eight-field status JSON as UTF-8 payload."""
    append_messages(as_messages(status, status_json(status), F.col("message_id")), topic)


def publish_fraud(status: DataFrame, topic: str) -> None:
    """Send the rows that either check objects to to the fraud alert topic."""
    publish_status(filter_fraud(status), topic)


def publish_genuine(status: DataFrame, topic: str) -> None:
    """Send the rows that both checks accept to the transaction status topic."""
    publish_status(filter_genuine(status), topic)
