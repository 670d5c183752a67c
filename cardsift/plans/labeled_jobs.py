"""Jobs over labeled history."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import groups, labeled, timeline
from cardsift.plans.history_jobs import EVENT_TIME_SQL, UNICODE_SPACE_SQL
from cardsift.sources.tables import read_table


def backtest_screening(spark: SparkSession, tables_dir: str, rules=None, scorer=None) -> DataFrame:
    """How much known fraud the screening catches or misses, by check and amount."""
    return labeled.backtest_screening(read_table(spark, tables_dir, "labeled_transactions"), rules, scorer)


def card_compromise_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where several cards were used before their first fraud."""
    return labeled.card_compromise_points(read_table(spark, tables_dir, "labeled_transactions"))


def last_verdict_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the status table knew of each labeled transaction's card just before it."""
    return timeline.last_verdict_before(read_table(spark, tables_dir, "labeled_transactions"),
                                        read_table(spark, tables_dir, "status_history"))


def fraud_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of category, hour, area and amount band that mark fraud."""
    return labeled.fraud_patterns(read_table(spark, tables_dir, "labeled_transactions"))


def linked_fraud_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of cards whose frauds happened close together in place and time."""
    return groups.linked_fraud_cards(read_table(spark, tables_dir, "labeled_transactions"))


# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above; tests compare each job with it.

_TIME_SQL = EVENT_TIME_SQL.format(t="trans_date_trans_time")
BACKTEST_SCREENING_SQL = f"""
WITH t AS (SELECT DISTINCT ON (txn_id) *, {_TIME_SQL} AS ts FROM labeled_transactions),
v AS (
  SELECT is_fraud, amt,
         CAST(coalesce(amt <= 500 AND amt >= 1 AND regexp_full_match(cc_num, '[0-9]{{9,19}}')
              AND abs(lat) <= 90 AND abs(longitude) <= 180 AND ts IS NOT NULL, false) AS INTEGER) AS rule_fraud_status,
         CAST(NOT isnan(amt) AND amt / 256 - 3 + CASE WHEN category = 'fuel_station' AND hour(ts) < 4 THEN 4 ELSE 0 END > 0
              AS INTEGER) AS ml_fraud_status
  FROM t)
SELECT rule_fraud_status, ml_fraud_status, is_fraud,
       CASE WHEN ml_fraud_status = 1 OR rule_fraud_status = 0 THEN 'fraud' ELSE 'genuine' END AS route,
       count(*) AS transactions, sum(amt) AS total_amount
FROM v GROUP BY 1, 2, 3, 4
"""

CARD_COMPROMISE_POINTS_SQL = f"""
WITH f AS (SELECT cc_num, min(unix_time) AS first_fraud FROM labeled_transactions WHERE is_fraud = 1 GROUP BY 1),
u AS (
  SELECT DISTINCT CAST(floor(lat) AS INTEGER) AS lat_degree, CAST(floor(longitude) AS INTEGER) AS lon_degree,
         coalesce(nullif(lower(regexp_replace(category, '^[{UNICODE_SPACE_SQL}]+|[{UNICODE_SPACE_SQL}]+$', '', 'g')), ''),
                  '(none)') AS category, cc_num, first_fraud
  FROM labeled_transactions LEFT JOIN f USING (cc_num)
  WHERE abs(lat) <= 90 AND abs(longitude) <= 180 AND (first_fraud IS NULL OR unix_time < first_fraud))
SELECT lat_degree, lon_degree, category, count(*) AS cards, count(first_fraud) AS defrauded_cards,
       count(first_fraud)::DOUBLE / count(*) AS defrauded_share
FROM u GROUP BY 1, 2, 3 HAVING count(first_fraud) >= 2
"""

LAST_VERDICT_BEFORE_SQL = f"""
WITH t AS (SELECT DISTINCT ON (txn_id) txn_id, cc_num, make_timestamp(unix_time * 1000000) AS ts FROM labeled_transactions),
s AS (SELECT cc_number, {EVENT_TIME_SQL.format(t="trans_date_and_time")} AS ts, ml_fraud_status = 1 OR rule_fraud_status = 0 AS fraud,
             ml_fraud_status = 0 AND rule_fraud_status = 1 AS genuine FROM status_history),
e AS (SELECT txn_id, s.*, max(s.ts) OVER (PARTITION BY txn_id) AS latest FROM t LEFT JOIN s ON s.cc_number = t.cc_num AND s.ts < t.ts)
SELECT txn_id, count(ts) AS earlier_rows, count(*) FILTER (WHERE fraud) AS earlier_fraud, any_value(latest) AS verdict_time,
       CASE WHEN coalesce(bool_or(fraud) FILTER (WHERE ts = latest), false) THEN 'fraud'
            WHEN coalesce(bool_or(genuine) FILTER (WHERE ts = latest), false) THEN 'genuine' END AS verdict
FROM e GROUP BY 1
"""

FRAUD_PATTERNS_SQL = f"""
WITH t AS (
  SELECT DISTINCT ON (txn_id) is_fraud,
         coalesce(nullif(lower(regexp_replace(category, '^[{UNICODE_SPACE_SQL}]+|[{UNICODE_SPACE_SQL}]+$', '', 'g')), ''), '(none)') AS category,
         CAST(unix_time % 86400 // 3600 AS INTEGER) AS hour,
         CASE WHEN abs(lat) <= 90 AND abs(longitude) <= 180 THEN CAST(floor(lat) AS INTEGER) END AS lat_degree,
         CASE WHEN abs(lat) <= 90 AND abs(longitude) <= 180 THEN CAST(floor(longitude) AS INTEGER) END AS lon_degree,
         CASE WHEN isnan(amt) THEN NULL WHEN amt < 1 THEN 'under 1' WHEN amt <= 100 THEN '1 to 100'
              WHEN amt <= 500 THEN 'over 100 to 500' ELSE 'over 500' END AS amount_band
  FROM labeled_transactions),
g AS (
  SELECT category, hour, lat_degree, lon_degree, amount_band, count(*) AS transactions, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
         15 - grouping(amount_band, lat_degree, hour, category) AS chosen
  FROM t GROUP BY CUBE (category, hour, (lat_degree, lon_degree), amount_band)),
p AS (SELECT * FROM g WHERE (chosen & 1 = 0 OR category IS NOT NULL) AND (chosen & 2 = 0 OR hour IS NOT NULL)
        AND (chosen & 4 = 0 OR lat_degree IS NOT NULL) AND (chosen & 8 = 0 OR amount_band IS NOT NULL))
SELECT a.category, a.hour, a.lat_degree, a.lon_degree, a.amount_band, a.transactions, a.frauds,
       a.frauds / a.transactions AS fraud_share, a.frauds / a.transactions / (o.frauds / o.transactions) AS lift
FROM p a, (SELECT frauds, transactions FROM p WHERE chosen = 0) o
WHERE a.chosen > 0 AND a.frauds >= 5 AND a.frauds * o.transactions >= 2 * o.frauds * a.transactions
  AND NOT EXISTS (
    SELECT 1 FROM p b WHERE b.chosen > 0 AND b.chosen <> a.chosen AND b.chosen & a.chosen = b.chosen
      AND (b.chosen & 1 = 0 OR b.category = a.category) AND (b.chosen & 2 = 0 OR b.hour = a.hour)
      AND (b.chosen & 4 = 0 OR (b.lat_degree = a.lat_degree AND b.lon_degree = a.lon_degree))
      AND (b.chosen & 8 = 0 OR b.amount_band = a.amount_band)
      AND b.frauds * a.transactions >= a.frauds * b.transactions)
"""

LINKED_FRAUD_CARDS_SQL = """
WITH RECURSIVE f AS (
  SELECT DISTINCT ON (txn_id) txn_id, cc_num AS c, amt, unix_time AS t, radians(lat) AS y, radians(longitude) AS x
  FROM labeled_transactions WHERE is_fraud = 1 AND abs(lat) <= 90 AND abs(longitude) <= 180),
l AS (
  SELECT DISTINCT a.c AS a, b.c AS b FROM f a JOIN f b ON a.c <> b.c AND abs(a.t - b.t) <= 86400
  AND 2 * 6371 * asin(least(1, sqrt(sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2))) <= 50),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS c, min(b) AS group_id FROM r GROUP BY 1)
SELECT g.c AS cc_number, group_id, any_value(n) AS group_cards, count(*) AS frauds, sum(amt) AS fraud_amount
FROM g JOIN f USING (c) JOIN (SELECT group_id, count(*) AS n FROM g GROUP BY 1) USING (group_id) GROUP BY 1, 2
"""
