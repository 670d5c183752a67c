"""Incremental reads of a topic: mirroring and draining a subscription.

A subscription is a streaming checkpoint: committing a micro-batch
acknowledges its messages, so a later drain on the same checkpoint delivers
only messages added since. The Parquet file sink records committed files in
its own log, so a restarted drain neither loses nor repeats rows.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsift.sources.topics import decoded, read_topic_stream
from cardsift.streaming.sinks import run_to_end


def copy_topic(spark: SparkSession, topic: str, sink: str, checkpoint: str,
               trigger: dict = None, max_files_per_trigger: int = None):
    """Stream every message of ``topic`` unchanged into the folder ``sink``."""
    return (read_topic_stream(spark, topic, max_files_per_trigger).writeStream
            .format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def drain_subscription(spark: SparkSession, topic: str, checkpoint: str, sink: str,
                       max_files_per_trigger: int = None) -> None:
    """Deliver every not yet acknowledged message as (message_id, text) to
    the folder ``sink``, acknowledge it, and stop when none is left."""
    query = (decoded(read_topic_stream(spark, topic, max_files_per_trigger)).writeStream
             .format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)


def delivered(spark: SparkSession, sink: str) -> DataFrame:
    """Rows committed to a drain or copy sink."""
    return spark.read.parquet(sink)
