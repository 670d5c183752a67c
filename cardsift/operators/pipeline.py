"""The screening chain: parse, judge, score, route.

Every step is a narrow, per-row transformation, so a screened batch is one
scan plus one code-generated stage: no shuffle, no Python.
"""

from pyspark.sql import DataFrame, functions as F

from cardsift.operators import clients, ingest, rules as rules_mod, scoring
from cardsift.operators.outputs import route
from cardsift.schemas import STATUS_COLUMNS


def screen_transactions(transactions: DataFrame, rules=None, scorer=None,
                        keep_rule_columns: bool = False) -> DataFrame:
    """message_id, the eight status columns and ``score`` for parsed
    transactions; with ``keep_rule_columns`` also one BOOLEAN per rule."""
    rules = rules_mod.example_rules() if rules is None else rules
    judged = rules_mod.judge(transactions, rules)
    extra = list(rules.keys()) if keep_rule_columns else []
    status = judged.select(
        "message_id", *rules_mod.status_columns(F.col("rule_fraud_status")), *extra)
    return scoring.score_model(status, scorer)


def screen_classified(classified: DataFrame, rules=None, scorer=None) -> DataFrame:
    """Screened rows, with ``route``, of the accepted part of
    ``ingest.classify_messages`` output."""
    screened = screen_transactions(ingest.accepted(classified), rules, scorer)
    return screened.select("message_id", *STATUS_COLUMNS, route().alias("route"))


def screen_batch(messages: DataFrame, rules=None, scorer=None) -> DataFrame:
    """Bounded or unbounded screening of raw messages: one row per accepted
    message with the eight status columns and its route."""
    return screen_classified(ingest.classify_messages(messages), rules, scorer)


def routed(classified: DataFrame, rules=None, scorer=None) -> DataFrame:
    """Every message of ``ingest.classify_messages`` output with its route:
    'rejected' when quarantined, else 'fraud' or 'genuine'. Keeps
    ``message_id``, ``publish_time``, ``reason`` and the status columns."""
    rules = rules_mod.example_rules() if rules is None else rules
    judged = rules_mod.judge(classified, rules)
    status = judged.select("message_id", "publish_time", "reason",
                           *rules_mod.status_columns(F.col("rule_fraud_status")))
    scored = scoring.score_model(status, scorer)
    return scored.withColumn(
        "route", F.when(F.col("reason").isNotNull(), F.lit("rejected")).otherwise(route()))


def screen_with_services(messages: DataFrame, make_rule_client, make_model_client,
                         mode: str = "argmax") -> DataFrame:
    """Screening with outside services (see ``operators.clients``): one row
    per accepted message with the eight status columns, ``error`` and
    ``route``. A row whose model call failed has a null model verdict and
    the route ``scoring_error``."""
    return screen_accepted_with_services(ingest.parse_transactions(messages), make_rule_client, make_model_client, mode)


def screen_accepted_with_services(transactions: DataFrame, make_rule_client, make_model_client,
                                  mode: str = "argmax") -> DataFrame:
    """``screen_with_services`` for transactions that are parsed already."""
    status = clients.apply_external_rules(transactions, make_rule_client)
    scored = clients.score_external_model(status, make_model_client, mode)
    return scored.select("message_id", *STATUS_COLUMNS, "error", F.when(F.col("ml_fraud_status").isNull(), F.lit("scoring_error"))
                         .otherwise(route()).alias("route"))
