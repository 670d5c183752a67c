"""Previous-row lookups within a key, without gathering a key in one task.

A window partitioned by card would send every transaction of a card to one
task, and one card can carry a large share of all traffic. Instead the rows
are range-partitioned on (key, order, tie-breaker), so a hot key spreads
over many partitions, and sorted within each partition. Each partition
finds every row's predecessor locally; only a partition's first row may
have its predecessor in an earlier partition, and those links are repaired
from a table with one row per partition (its last row), whose size is
bounded by the partition count and is therefore safe to broadcast.
"""

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F, types as T

from cardsift.functions.geo import haversine_km
from cardsift.sources.workspace import checkpoint_root

_CARRY = ["t_us", "lat", "lon"]

_LAG_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("pid", T.IntegerType()),
    T.StructField("is_first", T.BooleanType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("t_us", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("prev_t_us", T.LongType()),
    T.StructField("prev_lat", T.DoubleType()),
    T.StructField("prev_lon", T.DoubleType()),
])


def previous_in_sequence(rows: DataFrame, partitions: int = None) -> DataFrame:
    """For rows (message_id, key, t_us, lat, lon): each row with prev_t_us,
    prev_lat and prev_lon of the previous row of the same key ordered by
    (t_us, message_id); null for a key's first row."""
    def _lag_within_partition(batches):
        """Rows arrive sorted by (key, t_us, message_id). Emits each row with
        its predecessor inside the partition ('row'), then the partition's
        last row ('last'). Defined here so that it is shipped by value."""
        pid = TaskContext.get().partitionId()
        carried = None
        for pdf in batches:
            if pdf.empty:
                continue
            prev_key = pdf["key"].shift(1)
            prev = {c: pdf[c].shift(1) for c in _CARRY}
            first = pd.Series(False, index=pdf.index)
            if carried is None:
                first.iloc[0] = True
            else:
                prev_key.iloc[0] = carried["key"]
                for c in _CARRY:
                    prev[c].iloc[0] = carried[c]
            same = prev_key == pdf["key"]
            out = pd.DataFrame({
                "kind": "row", "pid": pid, "is_first": first,
                "message_id": pdf["message_id"], "key": pdf["key"],
                "t_us": pdf["t_us"], "lat": pdf["lat"], "lon": pdf["lon"],
                "prev_t_us": prev["t_us"].where(same).astype("Int64"),
                "prev_lat": prev["lat"].where(same), "prev_lon": prev["lon"].where(same),
            })
            carried = pdf.iloc[-1][["key", *_CARRY]].to_dict()
            yield out
        if carried is not None:
            yield pd.DataFrame({
                "kind": ["last"], "pid": [pid], "is_first": [False], "message_id": [None],
                "key": [carried["key"]], "t_us": [int(carried["t_us"])],
                "lat": [carried["lat"]], "lon": [carried["lon"]],
                "prev_t_us": pd.array([None], dtype="Int64"),
                "prev_lat": [None], "prev_lon": [None],
            })

    spark = rows.sparkSession
    order = ["key", "t_us", "message_id"]
    # Without an explicit count the range exchange uses the session's shuffle
    # partitions and adaptive execution may merge neighbouring ranges, which
    # keeps the global order that the boundary repair below relies on.
    ranged = (rows.repartitionByRange(partitions, *order) if partitions
              else rows.repartitionByRange(*order)).sortWithinPartitions(*order)
    checkpoint_root(spark)
    # Cut the lineage in the shared checkpoint folder: both the rows and the
    # partition boundaries below read the same materialized output.
    lagged = ranged.mapInPandas(_lag_within_partition, _LAG_SCHEMA).checkpoint(eager=True)

    lasts = lagged.where(F.col("kind") == "last")
    before = F.lag(F.struct("key", *_CARRY)).over(Window.orderBy("pid"))
    boundary = lasts.select("pid", before.alias("b"))
    data = lagged.where(F.col("kind") == "row")
    fixed = data.join(F.broadcast(boundary), "pid", "left")
    link = F.col("is_first") & F.coalesce(F.col("b.key") == F.col("key"), F.lit(False))
    prev_t = F.when(link, F.col("b.t_us")).otherwise(F.col("prev_t_us"))

    def carried(name):
        # Defined only where a previous row exists (pandas marks gaps as NaN).
        return F.when(prev_t.isNotNull(),
                      F.when(link, F.col(f"b.{name}")).otherwise(F.col(f"prev_{name}")))

    return fixed.select("message_id", "key", "t_us", "lat", "lon",
                        prev_t.alias("prev_t_us"),
                        carried("lat").alias("prev_lat"), carried("lon").alias("prev_lon"))


def consecutive_card_distance(transactions: DataFrame, partitions: int = None) -> DataFrame:
    """Per transaction (message_id, cc_number, event time, lat, lon): seconds
    and great-circle km since the same card's previous transaction."""
    rows = transactions.select(
        "message_id", F.col("cc_number").alias("key"),
        F.unix_micros(F.col("transaction_time")).alias("t_us"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    linked = previous_in_sequence(rows, partitions)
    gap = F.col("t_us") - F.col("prev_t_us")
    return linked.select(
        "message_id", F.col("key").alias("cc_number"),
        F.timestamp_micros(F.col("t_us")).alias("transaction_time"),
        ((gap - F.pmod(gap, F.lit(1_000_000))) / 1_000_000).cast("bigint").alias("seconds_since_previous"),
        haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
        .alias("km_from_previous"))
