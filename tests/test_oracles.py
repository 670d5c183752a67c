"""Jobs whose result SQL can state, compared with DuckDB on sample tables."""

import pytest
from pyspark.sql import functions as F

from cardsift.plans import history_jobs as H, ingest_jobs as I, labeled_jobs as L, reply_jobs as R
from tests.oracle import assert_same

CASES = [
    (I.redelivered_messages, I.REDELIVERED_MESSAGES_SQL),
    (I.dedupe_messages, I.DEDUPE_MESSAGES_SQL),
    (I.double_submitted_transactions, I.DOUBLE_SUBMITTED_TRANSACTIONS_SQL),
    (H.daily_route_counts, H.DAILY_ROUTE_COUNTS_SQL),
    (H.category_fraud_rate, H.CATEGORY_FRAUD_RATE_SQL),
    (H.top_fraud_cards, H.TOP_FRAUD_CARDS_SQL),
    (H.card_status_summary, H.CARD_STATUS_SUMMARY_SQL),
    (H.card_history_lookup, H.CARD_HISTORY_LOOKUP_SQL),
    (H.history_repeated_rows, H.HISTORY_REPEATED_ROWS_SQL),
    (H.fraud_rate_by_hour_of_day, H.FRAUD_RATE_BY_HOUR_OF_DAY_SQL),
    (H.curate_status_table, H.CURATE_STATUS_TABLE_SQL),
    (L.card_compromise_points, L.CARD_COMPROMISE_POINTS_SQL),
    (L.last_verdict_before, L.LAST_VERDICT_BEFORE_SQL),
    (L.fraud_patterns, L.FRAUD_PATTERNS_SQL),
    (R.apply_external_rules, R.APPLY_EXTERNAL_RULES_SQL),
    (R.score_external_model, R.SCORE_EXTERNAL_MODEL_SQL),
    (R.select_label_argmax, R.SELECT_LABEL_ARGMAX_SQL),
    (R.select_label_sticky, R.SELECT_LABEL_STICKY_SQL),
    (R.label_mode_disagreements, R.LABEL_MODE_DISAGREEMENTS_SQL),
    (R.model_version_fraud_rate, R.MODEL_VERSION_FRAUD_RATE_SQL),
    (R.rule_reply_disagreements, R.RULE_REPLY_DISAGREEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rule_service_health(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(R.rule_service_health(spark, tables), tables, R.RULE_SERVICE_HEALTH_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backtest_screening(spark, request, which):
    tables = request.getfixturevalue(which)
    # Sums of doubles depend on their order in the last digits.
    found = L.backtest_screening(spark, tables).withColumn("total_amount", F.round("total_amount", 4))
    assert_same(found, tables, f"SELECT * REPLACE (round(total_amount, 4) AS total_amount) FROM ({L.BACKTEST_SCREENING_SQL})")
