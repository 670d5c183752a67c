"""Parquet tables and catalog tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardsift.schemas import LINEAGE_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class MissingTableError(RuntimeError):
    """The target table does not exist; it is never created implicitly."""


def require_table(spark: SparkSession, table: str) -> None:
    if not spark.catalog.tableExists(table):
        raise MissingTableError(f"table {table!r} does not exist")


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table, matching columns by name.

    Fails when the table is missing and never creates it. Every table column
    must be present in ``df``; extra columns of ``df`` are ignored."""
    spark = df.sparkSession
    require_table(spark, table)
    columns = spark.table(table).columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack columns {missing} of table {table!r}")
    df.select(*columns).write.insertInto(table)


def replace_table(df: DataFrame, name: str, folder: str, partition_by: str) -> None:
    """Make ``name`` show exactly the rows of ``df``, stored by partition.

    Every call writes a new version below ``folder`` and then points the view
    ``name`` at it, so readers see the old rows or the new ones, never a mix,
    and a failed run changes nothing. Earlier versions stay until their owner
    deletes them. An existing table called ``name`` is refused."""
    version = f"{name}_{uuid.uuid4().hex}"
    # Rows of a partition meet in few tasks; large partitions are split again.
    (df.hint("rebalance", partition_by).write.partitionBy(partition_by)
     .option("path", f"{folder.rstrip('/')}/{version}").saveAsTable(version))
    columns = ", ".join(f"`{c}`" for c in df.columns)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {version}")


class NotReplaySafeError(RuntimeError):
    """The table lacks the columns by which a repeated write replaces itself."""


def require_replay_safe(spark: SparkSession, table: str) -> None:
    """Stop unless the table exists and carries the writer-id and batch-number columns."""
    require_table(spark, table)
    missing = [c for c in LINEAGE_COLUMNS if c not in spark.table(table).columns]
    if missing:
        raise NotReplaySafeError(
            f"table {table!r} lacks the partition columns {missing}; without them a repeated batch would double its rows")


def write_batch(df: DataFrame, table: str, writer_id: str, batch_id: int) -> None:
    """Append one batch of rows to an existing table so that writing the same
    batch again replaces it instead of doubling it.

    The table must be partitioned by ``stream_id`` and ``batch_id``; the
    rows replace partition (writer_id, batch_id) through a static-partition
    INSERT OVERWRITE, which leaves every other partition untouched. A table
    without these columns is refused."""
    spark = df.sparkSession
    require_replay_safe(spark, table)
    data_columns = [c for c in spark.table(table).columns if c not in LINEAGE_COLUMNS]
    view = f"batch_{uuid.uuid4().hex}"
    df.select(*data_columns).createOrReplaceTempView(view)
    try:
        quoted = ", ".join(f"`{c}`" for c in data_columns)
        safe_id = writer_id.replace("'", "")
        spark.sql(f"INSERT OVERWRITE TABLE {table} "
                  f"PARTITION (stream_id = '{safe_id}', batch_id = {int(batch_id)}) "
                  f"SELECT {quoted} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
