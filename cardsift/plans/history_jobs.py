"""Jobs over the status table of stored verdicts."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import history
from cardsift.plans.ingest_jobs import parsed_with_publish_time
from cardsift.sources.tables import read_table, replace_table
from cardsift.sources.workspace import fresh_dir

# The card looked up when no card number is given.
DEFAULT_LOOKUP_CARD = "4871039266251180"


def _status(spark, tables_dir):
    return read_table(spark, tables_dir, "status_history")


def daily_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fraud and genuine verdicts per transaction day."""
    return history.daily_route_counts(_status(spark, tables_dir))


def category_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud share of stored verdicts per cleaned category."""
    return history.category_fraud_rate(_status(spark, tables_dir))


def top_fraud_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty cards with the most stored fraud verdicts."""
    return history.top_fraud_cards(_status(spark, tables_dir))


def card_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict counts and transaction time span per card."""
    return history.card_status_summary(_status(spark, tables_dir))


def card_history_lookup(spark: SparkSession, tables_dir: str,
                        card_number: str = DEFAULT_LOOKUP_CARD) -> DataFrame:
    """Every stored verdict of one card."""
    return history.card_history(_status(spark, tables_dir), card_number)


def history_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows stored more than once."""
    return history.repeated_rows(_status(spark, tables_dir))


def fraud_rate_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud share of stored verdicts per UTC hour of day."""
    return history.fraud_rate_by_hour_of_day(_status(spark, tables_dir))


def curate_status_table(spark: SparkSession, tables_dir: str, name: str = "curated_status") -> DataFrame:
    """The status table cleaned and typed, stored by transaction day under ``name``."""
    replace_table(history.curated(_status(spark, tables_dir)), name, fresh_dir(spark, "curated"), "transaction_day")
    return spark.table(name)


def cards_unseen_in_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards on the topic without any stored verdict."""
    return history.cards_unseen(parsed_with_publish_time(spark, tables_dir),
                                _status(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above; tests compare each job with it.

# Readable UTC time of a transaction-time text, as in the time_readable rule.
EVENT_TIME_SQL = """CASE
  WHEN regexp_full_match({t}, '[0-9]{{1,10}}') THEN make_timestamp(CAST({t} AS BIGINT) * 1000000)
  WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?)?')
    THEN try_strptime(substr({t}, 1, 10) || ' ' || coalesce(nullif(substr({t}, 12, 8), ''), '00:00:00'),
                      '%Y-%m-%d %H:%M:%S')
END"""

FRAUD_SQL = "(ml_fraud_status = 1 OR rule_fraud_status = 0)"

# Unicode White_Space characters as an RE2 character-class body.
UNICODE_SPACE_SQL = "\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
GENUINE_SQL = "(ml_fraud_status = 0 AND rule_fraud_status = 1)"

DAILY_ROUTE_COUNTS_SQL = f"""
SELECT CAST({EVENT_TIME_SQL.format(t='trans_date_and_time')} AS DATE) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE {FRAUD_SQL}) AS fraud,
       count(*) FILTER (WHERE {GENUINE_SQL}) AS genuine
FROM status_history GROUP BY 1
"""

CATEGORY_FRAUD_RATE_SQL = f"""
WITH k AS (
  SELECT nullif(lower(regexp_replace(category, '^[{UNICODE_SPACE_SQL}]+|[{UNICODE_SPACE_SQL}]+$', '', 'g')), '')
           AS category, ml_fraud_status, rule_fraud_status
  FROM status_history)
SELECT category, count(*) AS rows, count(*) FILTER (WHERE {FRAUD_SQL}) AS fraud,
       (count(*) FILTER (WHERE {FRAUD_SQL}))::DOUBLE / count(*) AS fraud_rate
FROM k GROUP BY 1
"""

TOP_FRAUD_CARDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_rows DESC, cc_number ASC) AS INTEGER) AS rank,
       cc_number, fraud_rows
FROM (SELECT cc_number, count(*) AS fraud_rows FROM status_history
      WHERE {FRAUD_SQL} GROUP BY 1)
ORDER BY rank LIMIT 20
"""

CARD_STATUS_SUMMARY_SQL = f"""
SELECT cc_number, count(*) AS rows,
       count(*) FILTER (WHERE {FRAUD_SQL}) AS fraud,
       count(*) FILTER (WHERE {GENUINE_SQL}) AS genuine,
       min({EVENT_TIME_SQL.format(t='trans_date_and_time')}) AS first_time,
       max({EVENT_TIME_SQL.format(t='trans_date_and_time')}) AS last_time
FROM status_history GROUP BY 1
"""

CARD_HISTORY_LOOKUP_SQL = f"""
SELECT amount, category, longitude, latitude, cc_number, trans_date_and_time,
       ml_fraud_status, rule_fraud_status
FROM status_history WHERE cc_number = '{DEFAULT_LOOKUP_CARD}'
"""

HISTORY_REPEATED_ROWS_SQL = """
SELECT amount, category, longitude, latitude, cc_number, trans_date_and_time,
       ml_fraud_status, rule_fraud_status, count(*) AS copies
FROM status_history GROUP BY ALL HAVING count(*) > 1
"""

FRAUD_RATE_BY_HOUR_OF_DAY_SQL = f"""
WITH t AS (SELECT {EVENT_TIME_SQL.format(t='trans_date_and_time')} AS ts,
                  ml_fraud_status, rule_fraud_status FROM status_history)
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE {FRAUD_SQL}) AS fraud,
       (count(*) FILTER (WHERE {FRAUD_SQL}))::DOUBLE / count(*) AS fraud_rate
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""

_TIME_SQL = EVENT_TIME_SQL.format(t="trans_date_and_time")
CURATE_STATUS_TABLE_SQL = f"""
WITH k AS (
  SELECT *, CASE WHEN regexp_full_match(trans_date_and_time, '[0-9]{{13}}')
                 THEN make_timestamp(CAST(trans_date_and_time AS BIGINT) * 1000) ELSE {_TIME_SQL} END AS t,
         abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_earth
  FROM status_history)
SELECT t AS transaction_time, CAST(t AS DATE) AS transaction_day, cc_number, amount,
       nullif(lower(regexp_replace(category, '^[{UNICODE_SPACE_SQL}]+|[{UNICODE_SPACE_SQL}]+$', '', 'g')), '') AS category,
       CASE WHEN on_earth THEN latitude END AS latitude, CASE WHEN on_earth THEN longitude END AS longitude,
       ml_fraud_status, rule_fraud_status,
       CASE WHEN {FRAUD_SQL} THEN 'fraud' WHEN {GENUINE_SQL} THEN 'genuine' END AS route
FROM k
"""
