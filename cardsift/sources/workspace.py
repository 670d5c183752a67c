"""Scratch space for jobs that write: topics, sinks, checkpoints, models.

The shared folder named by ``spark.checkpoint.dir`` is used, so every
executor and a restarted driver see the same files. Only a local session
(master ``local[...]``) without that setting gets a fresh local folder,
registered as the session's checkpoint folder; on a cluster the setting is
required.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDirError(RuntimeError):
    """A cluster session has no shared ``spark.checkpoint.dir``."""


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None) or \
            sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsift-"))
        else:
            raise MissingCheckpointDirError(
                "set spark.checkpoint.dir to a folder shared by the driver and all executors")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never forces the steps before to run again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
