"""Landing raw messages: one parse pass that stores every outcome.

``land`` parses each message once and writes it under
``<path>/outcome=accepted`` (the six parsed fields) or
``<path>/outcome=rejected`` (the payload as received and the reason). The
rejected partition is the quarantine; screening reads the accepted
partition back (partition pruning skips the rejects), so a batch run
parses once, keeps its quarantine, and starts scoring from stored
columns instead of raw JSON.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cardsift.operators.ingest import classify_messages
from cardsift.schemas import TRANSACTION, TRANSACTION_FIELDS


INTAKE = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()), T.StructField("reason", T.StringType()),
    *[f for f in TRANSACTION.fields if f.name != "message_id"], T.StructField("outcome", T.StringType())])


def land(messages: DataFrame, path: str) -> None:
    """Parse and append every message to the intake folder ``path``."""
    classified = classify_messages(messages)
    rejected = F.col("reason").isNotNull()
    (classified.select(
        "message_id", "publish_time",
        F.when(rejected, F.col("payload")).alias("payload"),
        "reason", *TRANSACTION_FIELDS,
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("outcome"))
     .write.mode("append").partitionBy("outcome").parquet(path))


def accepted(spark: SparkSession, path: str) -> DataFrame:
    """Parsed transactions of the intake: message_id, publish_time and the
    six fields."""
    return (spark.read.schema(INTAKE).parquet(path).where(F.col("outcome") == "accepted")
            .select("message_id", "publish_time", *TRANSACTION_FIELDS))


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected messages of the intake: message_id, payload as received and
    the first reason that applies."""
    return (spark.read.schema(INTAKE).parquet(path).where(F.col("outcome") == "rejected")
            .select("message_id", "payload", "reason"))
