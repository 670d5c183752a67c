"""What came before, along each card's own time line.

Counting along a card in one window would send all its rows to one task, and one
card may hold much of the traffic. Time is therefore cut into blocks: each block is
added up first, a window over the few blocks of a card carries the totals on, and
rows are only ordered within their block. Everything stays in DataFrame operations.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from cardsift.functions.time import event_time
from cardsift.operators.outputs import is_fraud, route

BLOCK_SECONDS = 3600


def _in_block() -> WindowSpec:
    return Window.partitionBy("cc_number", "block")


def _earlier_blocks() -> WindowSpec:
    return Window.partitionBy("cc_number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)


def _block(seconds: str) -> Column:
    return F.floor(F.col(seconds) / BLOCK_SECONDS).alias("block")


def last_verdict_before(labeled: DataFrame, status: DataFrame) -> DataFrame:
    """For each labeled transaction: the card's stored verdicts before it.

    One row per ``txn_id``: how many earlier rows, how many of them fraud, and
    time and route of the latest ('fraud' if any row of that second has it). Rows
    at the same second or later never count, so nothing of the future is seen."""
    asked = labeled.dropDuplicates(["txn_id"]).select(
        "txn_id", F.col("cc_num").alias("cc_number"), F.col("unix_time").alias("second"))
    stored = (status.select("cc_number", F.unix_seconds(event_time(F.col("trans_date_and_time"))).alias("second"),
                            is_fraud().alias("fraud"), route().alias("route"))
              .where("second IS NOT NULL").groupBy("cc_number", "second")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if("fraud").alias("fraud"),
                   F.min("route").alias("route")))  # 'fraud' sorts before 'genuine', and null counts only alone
    # One row per card and second, so rows of a block are bounded however busy the card is.
    seconds = (stored.unionByName(asked.select("cc_number", "second").distinct(), allowMissingColumns=True)
               .groupBy("cc_number", "second")
               .agg(F.sum("rows").alias("rows"), F.sum("fraud").alias("fraud"), F.max("route").alias("route"),
                    F.count_if(F.col("rows").isNull()).alias("asked"))
               .withColumn("latest", F.when(F.col("rows") > 0, F.struct("second", "route")))
               .select("*", _block("second")))
    blocks = (seconds.groupBy("cc_number", "block")
              .agg(F.sum("rows").alias("rows"), F.sum("fraud").alias("fraud"), F.max_by("latest", F.when(F.col("rows") > 0, F.col("second"))).alias("latest"))
              .select("cc_number", "block", F.sum("rows").over(_earlier_blocks()).alias("rows_before"),
                      F.sum("fraud").over(_earlier_blocks()).alias("fraud_before"),
                      F.last("latest", ignorenulls=True).over(_earlier_blocks()).alias("latest_before")))
    earlier = _in_block().orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    within = seconds.select(
        "cc_number", "block", "second", "asked", F.sum("rows").over(earlier).alias("rows"), F.sum("fraud").over(earlier).alias("fraud"),
        F.last("latest", ignorenulls=True).over(earlier).alias("latest")).where("asked > 0")

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))

    known = within.join(blocks, ["cc_number", "block"]).select(
        "cc_number", "second", total("rows").alias("earlier_rows"), total("fraud").alias("earlier_fraud"),
        F.coalesce("latest", "latest_before").alias("latest"))
    return asked.join(known, ["cc_number", "second"]).select(
        "txn_id", "earlier_rows", "earlier_fraud", F.timestamp_seconds("latest.second").alias("verdict_time"),
        F.col("latest.route").alias("verdict"))


def burst_alerts(activity: DataFrame, least: int = 5, seconds: int = 600) -> DataFrame:
    """One alert when a card reaches ``least`` transactions within ``seconds``, and none again until it calms down.

    activity: cc_number, second, transactions and total_amount, one row per card
    and second. A second is busy when the window that ends with it holds enough;
    it raises an alert unless the card's second before it was busy too, less than
    a window ago."""
    length = max(BLOCK_SECONDS, 2 * seconds)
    own = F.floor(F.col("second") / length)
    # The end of each block is repeated in the next one, which looks back that far.
    shared = activity.select("*", F.explode(F.when(
        F.col("second") >= (own + 1) * length - 2 * seconds, F.array(own, own + 1)).otherwise(F.array(own))).alias("block"))
    row = _in_block().orderBy("second")
    window = row.rangeBetween(1 - seconds, 0)
    counted = shared.select("cc_number", "block", "second", F.sum("transactions").over(window).alias("transactions"),
                            F.sum("total_amount").over(window).alias("total_amount"))
    busy = F.col("transactions") >= least
    going_on = F.lag(busy).over(row) & (F.col("second") - F.lag("second").over(row) < seconds)
    return (counted.select("*", going_on.alias("going_on"))
            .where(busy & ~F.coalesce("going_on", F.lit(False)) & (F.col("block") == own))
            .select("cc_number", F.timestamp_seconds("second").alias("alert_time"), "transactions", "total_amount"))


def spending_shift(transactions: DataFrame, least_side: int = 5, least_rows: int = 20) -> DataFrame:
    """The moment at which each card's spending level changed most.

    transactions: message_id, cc_number, second, amount (1 or more). Levels are
    geometric means. ``strength`` is the share of the variation of log amounts that
    two levels explain, at the best split with ``least_side`` rows on each side.
    Of splits within 1e-9 of the best the earliest is taken. Cards with fewer than
    ``least_rows`` rows, or one amount only, have no row."""
    rows = transactions.select("cc_number", "message_id", "second", F.log("amount").alias("x"), "amount", _block("second"))
    card = Window.partitionBy("cc_number")
    blocks = (rows.groupBy("cc_number", "block")
              .agg(F.count(F.lit(1)).alias("rows"), F.avg("x").alias("level"), F.var_pop("x").alias("spread"),
                   F.min("amount").alias("low"), F.max("amount").alias("high"))
              .select("*", F.sum("rows").over(card).alias("n"),
                      (F.sum(F.col("level") * F.col("rows")).over(card) / F.sum("rows").over(card)).alias("mean"),
                      (F.min("low").over(card) < F.max("high").over(card)).alias("varied"))
              .where((F.col("n") >= least_rows) & F.col("varied"))
              .select("cc_number", "block", "n", "mean",
                      F.sum("rows").over(_earlier_blocks()).alias("rows_before"),
                      F.sum(F.col("rows") * (F.col("level") - F.col("mean"))).over(_earlier_blocks()).alias("excess_before"),
                      F.sum(F.col("rows") * (F.col("spread") + F.pow(F.col("level") - F.col("mean"), 2))).over(card).alias("variation")))
    earlier = _in_block().orderBy("second", "message_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(blocks, ["cc_number", "block"]).select(
        "cc_number", "block", "second", "message_id", "n", "mean", "variation",
        (F.count(F.lit(1)).over(earlier) + F.coalesce("rows_before", F.lit(0))).alias("k"),
        (F.coalesce(F.sum(F.col("x") - F.col("mean")).over(earlier), F.lit(0.0)) + F.coalesce("excess_before", F.lit(0.0))).alias("excess"))
    after = F.col("n") - F.col("k")
    splits = placed.where((F.col("k") >= least_side) & (after >= least_side)).select(
        "*", (F.pow("excess", 2) * F.col("n") / (F.col("k") * after * F.col("variation"))).alias("strength"))
    # The best of each block first, so that few rows of a card meet.
    for group in (_in_block(), card):
        splits = splits.select("*", F.max("strength").over(group).alias("best")).where("strength >= best - 1e-9").drop("best")
    first = F.min_by(F.struct("n", "second", "mean", "excess", "k", "strength"), F.struct("second", "message_id"))
    found = splits.groupBy("cc_number").agg(first.alias("s")).select("cc_number", "s.*")
    return found.select(
        "cc_number", F.col("n").alias("transactions"), F.timestamp_seconds("second").alias("shift_time"),
        F.exp(F.col("mean") + F.col("excess") / F.col("k")).alias("level_before"),
        F.exp(F.col("mean") - F.col("excess") / after).alias("level_after"), "strength")
