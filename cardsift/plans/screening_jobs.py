"""Jobs over the screening chain with the example rules and scorer."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardsift.operators import outputs, pipeline, rules, scoring
from cardsift.plans.ingest_jobs import landed_intake, parse_transactions
from cardsift.schemas import STATUS_COLUMNS
from cardsift.sources import intake


def apply_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed transaction with one flag per example rule."""
    return rules.apply_rules(parse_transactions(spark, tables_dir))


def to_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows with the rule verdict and a model verdict of 0."""
    return rules.to_status(parse_transactions(spark, tables_dir))


def score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows scored by the example scorer."""
    return scoring.score_model(to_status(spark, tables_dir))


def model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six model inputs of every screened row."""
    return scoring.model_features(score_model(spark, tables_dir))


def to_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened rows in the status table's eight columns."""
    return outputs.to_table_rows(score_model(spark, tables_dir))


def _status_only(df: DataFrame) -> DataFrame:
    return df.select("message_id", *STATUS_COLUMNS)


def filter_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened rows that either check objects to."""
    return _status_only(outputs.filter_fraud(score_model(spark, tables_dir)))


def filter_genuine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened rows that both checks accept."""
    return _status_only(outputs.filter_genuine(score_model(spark, tables_dir)))


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per verdict pair with its route."""
    return outputs.route_counts(score_model(spark, tables_dir))


def screen_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded end-to-end screening of every stored message. Messages are
    parsed once into a new intake folder, whose rejected partition is the
    quarantine; the accepted transactions are judged, scored and routed."""
    transactions = intake.accepted(spark, landed_intake(spark, tables_dir)).drop("publish_time")
    screened = pipeline.screen_transactions(transactions)
    return screened.select("message_id", *STATUS_COLUMNS, outputs.route().alias("route"))


def flagged_with_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud-routed transactions with the rules that failed and whether the
    model objected."""
    screened = pipeline.screen_transactions(
        parse_transactions(spark, tables_dir), keep_rule_columns=True)
    failed = F.array_compact(F.array(
        *[F.when(~F.col(n), F.lit(n)) for n in rules.RULE_NAMES]))
    return (outputs.filter_fraud(screened)
            .select("message_id", "cc_number", "amount", failed.alias("failed_rules"),
                    (F.col("ml_fraud_status") == 1).alias("model_flagged")))


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per example rule; all five rules are listed."""
    judged = rules.apply_rules(parse_transactions(spark, tables_dir))
    totals = judged.agg(*[F.count_if(~F.col(n)).alias(n) for n in rules.RULE_NAMES])
    pairs = ", ".join(f"'{n}', `{n}`" for n in rules.RULE_NAMES)
    return totals.select(F.expr(f"stack({len(rules.RULE_NAMES)}, {pairs}) AS (rule, failures)"))


def transactions_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-field JSON request body of each parsed transaction."""
    return outputs.transactions_to_json(parse_transactions(spark, tables_dir))


def status_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-field notification JSON of each screened row."""
    return outputs.status_to_json(score_model(spark, tables_dir))
