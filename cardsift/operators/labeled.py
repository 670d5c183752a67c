"""Analytics over labeled transactions, whose fraud is known."""

from pyspark.sql import Column, DataFrame, functions as F

from cardsift.functions.text import category_key
from cardsift.functions.time import utc_hour
from cardsift.operators import rules as rules_mod, scoring
from cardsift.operators.outputs import route


def backtest_screening(labeled: DataFrame, rules=None, scorer=None) -> DataFrame:
    """Transactions and money per rule verdict, model verdict and true label.

    Copies of a ``txn_id`` count once. The label passes by the rules and the
    scorer unread, under a name of its own."""
    transactions = labeled.dropDuplicates(["txn_id"]).select(
        F.col("amt").alias("amount"), F.col("trans_date_trans_time").alias("dateTime"),
        F.col("cc_num").alias("cardNo"), "longitude", F.col("lat").alias("latitude"), "category",
        F.col("is_fraud").alias("_known"))
    judged = rules_mod.judge(transactions, rules)
    status = judged.select("_known", *rules_mod.status_columns(F.col("rule_fraud_status")))
    return (scoring.score_model(status, scorer)
            .groupBy("rule_fraud_status", "ml_fraud_status", F.col("_known").alias("is_fraud"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"))
            .select("rule_fraud_status", "ml_fraud_status", "is_fraud", route().alias("route"),
                    "transactions", "total_amount"))


def card_compromise_points(labeled: DataFrame, min_defrauded: int = 2) -> DataFrame:
    """One-degree areas and categories where cards were used before their first fraud.

    Rows are reduced to each card's first use of an area and category before
    the join, so a card with very many transactions brings few rows to it."""
    first_fraud = (labeled.where(F.col("is_fraud") == 1).groupBy("cc_num")
                   .agg(F.min("unix_time").alias("first_fraud")))
    located = labeled.where((F.abs("lat") <= 90) & (F.abs("longitude") <= 180))
    uses = (located.groupBy(F.floor("lat").cast("int").alias("lat_degree"),
                            F.floor("longitude").cast("int").alias("lon_degree"),
                            category_key(F.col("category"), "(none)").alias("category"), "cc_num")
            .agg(F.min("unix_time").alias("first_use")))
    before = (uses.join(first_fraud, "cc_num", "left")
              .where(F.col("first_fraud").isNull() | (F.col("first_use") < F.col("first_fraud"))))
    return (before.groupBy("lat_degree", "lon_degree", "category")
            .agg(F.count(F.lit(1)).alias("cards"), F.count("first_fraud").alias("defrauded_cards"))
            .where(F.col("defrauded_cards") >= min_defrauded)
            .withColumn("defrauded_share", F.col("defrauded_cards") / F.col("cards")))


PATTERN = ["category", "hour", "lat_degree", "lon_degree", "amount_band"]
# The attributes of a pattern; an area has two columns.
ATTRIBUTES = [["category"], ["hour"], ["lat_degree", "lon_degree"], ["amount_band"]]


def fraud_patterns(labeled: DataFrame, min_frauds: int = 5, factor: int = 2) -> DataFrame:
    """Combinations of category, hour, area and amount band that mark fraud.

    A combination is kept if it matches ``min_frauds`` frauds, its share of fraud is
    ``factor`` times that of all transactions, and no part of it does as well: each
    attribute then adds something. Shares are compared as exact fractions.
    Transactions are counted per full combination first, and all further steps
    start from these counts."""
    on_earth = (F.abs("lat") <= 90) & (F.abs("longitude") <= 180)
    amount = F.col("amt")
    band = (F.when(F.isnan(amount), F.lit(None)).when(amount < 1, "under 1").when(amount <= 100, "1 to 100")
            .when(amount <= 500, "over 100 to 500").when(amount > 500, "over 500"))
    full = (labeled.dropDuplicates(["txn_id"])
            .groupBy(category_key(F.col("category"), "(none)").alias("category"),
                     utc_hour(F.timestamp_seconds("unix_time")).alias("hour"),
                     F.when(on_earth, F.floor("lat")).cast("int").alias("lat_degree"),
                     F.when(on_earth, F.floor("longitude")).cast("int").alias("lon_degree"), band.alias("amount_band"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("frauds")))

    def kept_alone(chosen: list) -> Column:
        """The attributes ``chosen`` of a row, the others null; null as a whole if one of them is unknown."""
        names = [c for attribute in chosen for c in attribute]
        known = F.lit(True)
        for c in names:
            known = known & F.col(c).isNotNull()
        number = sum(1 << k for k, attribute in enumerate(ATTRIBUTES) if attribute in chosen)
        return F.when(known, F.struct(F.lit(number).alias("chosen"), *[
            (F.col(c) if c in names else F.lit(None).cast(full.schema[c].dataType)).alias(c) for c in PATTERN]))

    def parts(rows: DataFrame, sets: list, *others: str) -> DataFrame:
        found = F.array_compact(F.array(*[kept_alone(chosen) for chosen in sets]))
        return rows.select(*others, F.explode(found).alias("p")).select(*others, "p.*")

    sets = [[a for k, a in enumerate(ATTRIBUTES) if n >> k & 1] for n in range(1 << len(ATTRIBUTES))]
    counts = (parts(full, sets, "transactions", "frauds").groupBy("chosen", *PATTERN)
              .agg(F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds")))
    everything = counts.where("chosen = 0")
    n, f = everything.select("transactions").scalar(), everything.select("frauds").scalar()

    def exact(x) -> Column:
        return x.cast("decimal(19,0)")

    strong = (counts.where((F.col("chosen") > 0) & (F.col("frauds") >= min_frauds))
              .where(exact(F.col("frauds")) * exact(n) >= factor * exact(f) * exact(F.col("transactions"))))
    named = strong.select("*", F.struct("chosen", *PATTERN).alias("whole"), F.col("transactions").alias("n"), F.col("frauds").alias("f"))
    # Each strong pattern meets its own parts, at most 14 of them.
    smaller = parts(named, sets[1:], "whole", "n", "f").where("chosen != whole.chosen")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ["chosen", *PATTERN]]
    beaten = (smaller.alias("a").join(counts.alias("b"), same)
              .where(exact(F.col("b.frauds")) * exact(F.col("n")) >= exact(F.col("f")) * exact(F.col("b.transactions")))
              .select("whole").distinct())
    return named.join(beaten, "whole", "left_anti").select(
        *PATTERN, "transactions", "frauds", (F.col("frauds") / F.col("transactions")).alias("fraud_share"),
        (F.col("frauds") / F.col("transactions") / (f / n)).alias("lift"))
