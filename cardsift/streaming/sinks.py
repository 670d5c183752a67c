"""Replay-safe micro-batch writers for folders.

Structured Streaming may run a micro-batch again after a failure. These
writers key every write by batch id and use dynamic partition overwrite, so
a replay replaces the batch's own files and nothing else.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def run_to_end(query) -> None:
    """Wait for a query started with an ``availableNow`` trigger and raise
    its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_id_for(checkpoint: str) -> str:
    """Writer id tied to a checkpoint: a restart from the same checkpoint
    keeps it, a new checkpoint gets a new one."""
    return hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]


def write_batch_folder(df: DataFrame, path: str, writer_id: str, batch_id: int) -> None:
    """Write one micro-batch under ``path/stream_id=../batch_id=..``."""
    (df.withColumn("stream_id", F.lit(writer_id))
     .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("stream_id", "batch_id").parquet(path))


def read_latest(spark: SparkSession, path: str, keys: list, rows: T.StructType) -> DataFrame:
    """Current value of each key from a folder of per-batch updates: the row
    of its highest batch id. One aggregate keyed by ``keys``. ``rows`` is the
    updates' schema, so a stream without rows gives an empty table."""
    schema = T.StructType(rows.fields + [T.StructField("stream_id", T.StringType()),
                                         T.StructField("batch_id", T.LongType())])
    updates = spark.read.schema(schema).parquet(path)
    values = [c for c in updates.columns if c not in keys + ["stream_id", "batch_id"]]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return updates.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")
