"""Validity rules over parsed transactions.

A rule is a boolean Column over the transaction fields; a row is valid
(``rule_fraud_status = 1``) only when every rule is true. A rule that
evaluates to null counts as false. The five example rules below are this
library's own defaults; callers pass their own mapping to replace them.
"""

from collections import OrderedDict

from pyspark.sql import Column, DataFrame, functions as F

from cardsift.functions.time import event_time

# Example rule parameters: amounts from 1 to 500 inclusive, card numbers of
# 9 to 19 ASCII digits.
AMOUNT_LIMIT = 500.0
AMOUNT_MINIMUM = 1.0
CARD_NUMBER = r"^[0-9]{9,19}\z"

RULE_NAMES = ["amount_limit", "amount_minimum", "card_format", "coordinates", "time_readable"]


def example_rules() -> "OrderedDict[str, Column]":
    """The five example rules, in reporting order, over transaction columns."""
    amount, lat, lon = F.col("amount"), F.col("latitude"), F.col("longitude")
    return OrderedDict([
        ("amount_limit", amount <= AMOUNT_LIMIT),
        ("amount_minimum", amount >= AMOUNT_MINIMUM),
        ("card_format", F.col("cardNo").rlike(CARD_NUMBER)),
        ("coordinates", (F.abs(lat) <= 90) & (F.abs(lon) <= 180)),
        ("time_readable", event_time(F.col("dateTime")).isNotNull()),
    ])


def all_rules_hold(rule_columns) -> Column:
    """1 when every given boolean column is true, else 0 (nulls are false)."""
    ok = F.lit(True)
    for c in rule_columns:
        ok = ok & F.coalesce(c, F.lit(False))
    return F.when(ok, 1).otherwise(0).cast("int")


def judge(transactions: DataFrame, rules=None) -> DataFrame:
    """The transactions with one BOOLEAN column per rule (nulls made false)
    and ``rule_fraud_status``."""
    rules = example_rules() if rules is None else rules
    judged = transactions.select(
        "*", *[F.coalesce(rule, F.lit(False)).alias(name) for name, rule in rules.items()])
    return judged.withColumn("rule_fraud_status", all_rules_hold([F.col(n) for n in rules]))


def apply_rules(transactions: DataFrame, rules=None) -> DataFrame:
    """message_id, one BOOLEAN per rule and the combined ``rule_fraud_status``."""
    rules = example_rules() if rules is None else rules
    return judge(transactions, rules).select("message_id", *rules.keys(), "rule_fraud_status")


def status_columns(valid: Column) -> list:
    """Status-row projection of a transaction, with model verdict 0."""
    return [
        F.col("amount"), F.col("category"), F.col("longitude"), F.col("latitude"),
        F.col("cardNo").alias("cc_number"),
        F.col("dateTime").alias("trans_date_and_time"),
        F.lit(0).cast("int").alias("ml_fraud_status"),
        valid.cast("int").alias("rule_fraud_status"),
    ]


def to_status(transactions: DataFrame, rules=None) -> DataFrame:
    """Status rows: message_id, the eight status columns, model verdict 0."""
    rules = example_rules() if rules is None else rules
    return transactions.select("message_id", *status_columns(all_rules_hold(rules.values())))
