"""Routing and output shapes of screened rows.

``ml_fraud_status = 1`` means the model calls fraud; ``rule_fraud_status = 1``
means the rules call the transaction *valid*. A row is genuine only when the
model says 0 and the rules say 1. Both filters are written as stated, so a
flag outside 0/1 passes neither.
"""

from pyspark.sql import Column, DataFrame, functions as F

from cardsift.schemas import STATUS_COLUMNS

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def is_fraud(ml: Column = None, rule: Column = None) -> Column:
    ml = F.col("ml_fraud_status") if ml is None else ml
    rule = F.col("rule_fraud_status") if rule is None else rule
    return (ml == 1) | (rule == 0)


def is_genuine(ml: Column = None, rule: Column = None) -> Column:
    ml = F.col("ml_fraud_status") if ml is None else ml
    rule = F.col("rule_fraud_status") if rule is None else rule
    return (ml == 0) & (rule == 1)


def route(ml: Column = None, rule: Column = None) -> Column:
    """'fraud', 'genuine', or null for a flag pair that neither filter keeps."""
    return (F.when(is_fraud(ml, rule), F.lit("fraud"))
            .when(is_genuine(ml, rule), F.lit("genuine")))


def filter_fraud(status: DataFrame) -> DataFrame:
    return status.where(F.coalesce(is_fraud(), F.lit(False)))


def filter_genuine(status: DataFrame) -> DataFrame:
    return status.where(F.coalesce(is_genuine(), F.lit(False)))


def to_table_rows(status: DataFrame) -> DataFrame:
    """The eight status columns in declared order and nothing else."""
    return status.select(*STATUS_COLUMNS)


def request_body() -> Column:
    """Six-field JSON body sent to a rule service, nulls written as null."""
    body = F.struct("amount", "dateTime", "cardNo", "longitude", "latitude", "category")
    return F.to_json(body, _JSON_OPTIONS)


def transactions_to_json(transactions: DataFrame) -> DataFrame:
    """message_id and the six-field JSON body sent to a rule service."""
    return transactions.select("message_id", request_body().alias("value"))


def status_json(status: DataFrame) -> Column:
    """Compact eight-field notification JSON in declared order, nulls kept."""
    return F.to_json(F.struct(*STATUS_COLUMNS), _JSON_OPTIONS)


def status_to_json(status: DataFrame) -> DataFrame:
    return status.select("message_id", status_json(status).alias("value"))


def route_counts(status: DataFrame) -> DataFrame:
    """Rows per (rule, model) verdict pair with the route the pair takes."""
    return (status.groupBy("rule_fraud_status", "ml_fraud_status").count()
            .select("rule_fraud_status", "ml_fraud_status",
                    F.when(is_genuine(), F.lit("genuine")).otherwise(F.lit("fraud")).alias("route"),
                    F.col("count").alias("rows")))
