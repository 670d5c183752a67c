"""Jobs over the recorded replies of the rule service and the model."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import replies, rules
from cardsift.plans.ingest_jobs import parse_transactions
from cardsift.sources.tables import read_table


def _rule_replies(spark, tables_dir):
    return read_table(spark, tables_dir, "rule_replies")


def _model_replies(spark, tables_dir):
    return read_table(spark, tables_dir, "model_replies")


def apply_external_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity flag of every recorded rule-service reply."""
    return replies.apply_external_rules(_rule_replies(spark, tables_dir))


def score_external_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud flag and top score of every recorded model reply."""
    return replies.score_external_model(_model_replies(spark, tables_dir))


def select_label_argmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-score reading of each label/score list."""
    return replies.label_replies(_model_replies(spark, tables_dir), "argmax")


def select_label_sticky(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sticky reading of each label/score list."""
    return replies.label_replies(_model_replies(spark, tables_dir), "sticky")


def label_mode_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies whose sticky and highest-score readings differ."""
    return replies.label_mode_disagreements(_model_replies(spark, tables_dir))


def model_version_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of fraud flags per model version."""
    return replies.model_version_fraud_rate(_model_replies(spark, tables_dir))


def reply_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and model reply counts per parsed message."""
    return replies.reply_coverage(parse_transactions(spark, tables_dir),
                                  _rule_replies(spark, tables_dir),
                                  _model_replies(spark, tables_dir))


def replay_recorded_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts and routes rebuilt from the recorded replies."""
    return replies.replay_recorded_verdicts(parse_transactions(spark, tables_dir),
                                            _rule_replies(spark, tables_dir),
                                            _model_replies(spark, tables_dir))


def rule_reply_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose recorded rule replies disagree."""
    return replies.rule_reply_disagreements(_rule_replies(spark, tables_dir))


def example_rules_vs_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the example rules with the rule service's verdicts."""
    example = (rules.apply_rules(replies.distinct_transactions(parse_transactions(spark, tables_dir)))
               .select("message_id", "rule_fraud_status"))
    return replies.rules_vs_service(example, _rule_replies(spark, tables_dir))



def rule_service_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-service replies per hour by outcome."""
    return replies.rule_service_health(_rule_replies(spark, tables_dir))

# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above; tests compare each job with it.

RULE_FLAG_SQL = "CAST(coalesce(lower(reply) = 'true', false) AS INTEGER)"

# Fold of a label/score list; {mode_flag} is the flag kept when an entry
# takes the lead.
_FOLD_SQL = """list_reduce(
  list_filter(predictions, lambda e: e.label IS NOT NULL AND e.score IS NOT NULL),
  lambda acc, e: CASE WHEN e.score > acc.best
                      THEN {{'flag': {mode_flag}, 'best': e.score}} ELSE acc END,
  {{'flag': 0, 'best': 0.0::DOUBLE}})"""
_FRAUD_LABEL_SQL = "CASE WHEN lower(e.label) = '1' THEN 1 ELSE 0 END"
ARGMAX_FOLD_SQL = _FOLD_SQL.format(mode_flag=_FRAUD_LABEL_SQL)
STICKY_FOLD_SQL = _FOLD_SQL.format(mode_flag=f"greatest(acc.flag, {_FRAUD_LABEL_SQL})")

APPLY_EXTERNAL_RULES_SQL = f"""
SELECT message_id, replied_at, {RULE_FLAG_SQL} AS rule_fraud_status FROM rule_replies
"""

SCORE_EXTERNAL_MODEL_SQL = f"""
WITH f AS (SELECT *, {ARGMAX_FOLD_SQL} AS fold FROM model_replies)
SELECT message_id, predicted_at, model_version,
       CAST(fold.flag AS INTEGER) AS ml_fraud_status, fold.best AS top_score,
       CASE WHEN predictions IS NULL THEN 'no_predictions' END AS error
FROM f
"""

SELECT_LABEL_ARGMAX_SQL = f"""
WITH f AS (SELECT *, {ARGMAX_FOLD_SQL} AS fold FROM model_replies WHERE predictions IS NOT NULL)
SELECT message_id, predicted_at, CAST(fold.flag AS INTEGER) AS ml_fraud_status,
       fold.best AS top_score FROM f
"""

SELECT_LABEL_STICKY_SQL = f"""
WITH f AS (SELECT *, {STICKY_FOLD_SQL} AS fold FROM model_replies WHERE predictions IS NOT NULL)
SELECT message_id, predicted_at, CAST(fold.flag AS INTEGER) AS ml_fraud_status,
       fold.best AS top_score FROM f
"""

LABEL_MODE_DISAGREEMENTS_SQL = f"""
WITH f AS (SELECT message_id, predicted_at,
                  CAST(({STICKY_FOLD_SQL}).flag AS INTEGER) AS sticky_flag,
                  CAST(({ARGMAX_FOLD_SQL}).flag AS INTEGER) AS argmax_flag
           FROM model_replies WHERE predictions IS NOT NULL)
SELECT * FROM f WHERE sticky_flag <> argmax_flag
"""

MODEL_VERSION_FRAUD_RATE_SQL = f"""
WITH f AS (SELECT model_version, ({ARGMAX_FOLD_SQL}).flag AS flag
           FROM model_replies WHERE predictions IS NOT NULL)
SELECT model_version, count(*) AS replies, count(*) FILTER (WHERE flag = 1) AS fraud,
       (count(*) FILTER (WHERE flag = 1))::DOUBLE / count(*) AS fraud_rate
FROM f GROUP BY 1
"""

RULE_REPLY_DISAGREEMENTS_SQL = f"""
SELECT message_id, count(*) AS replies,
       count(*) FILTER (WHERE {RULE_FLAG_SQL} = 1) AS valid_replies,
       max(replied_at) AS last_replied_at
FROM rule_replies GROUP BY 1
HAVING count(*) FILTER (WHERE {RULE_FLAG_SQL} = 1) BETWEEN 1 AND count(*) - 1
"""

RULE_SERVICE_HEALTH_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch(replied_at) / 3600) * 3600 * 1000000 AS BIGINT)) AS hour_start,
       CASE WHEN http_status IS NULL OR reply IS NULL THEN 'transport_failure'
            WHEN http_status >= 400 THEN 'error_status'
            WHEN {RULE_FLAG_SQL} = 1 THEN 'valid' ELSE 'invalid' END AS outcome,
       count(*) AS replies
FROM rule_replies GROUP BY ALL
"""
