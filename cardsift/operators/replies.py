"""Recorded replies of the rule service and the scoring model.

A rule reply means valid only when its body is ``true`` in any letter case,
untrimmed; anything else -- ``true`` plus a newline, an error page, an empty
or missing body -- means invalid, and the HTTP status is ignored. A model
reply is read with a label fold (see ``functions.labels``).

Replays pick, per message, the latest reply: the rule verdict of the latest
rule reply (0 when tied replies disagree) and the model verdict of the
latest reply that carries predictions (1 when tied replies disagree). Both
are single hash aggregates keyed by message id, with map-side combining.
"""

from pyspark.sql import Column, DataFrame, functions as F

from cardsift.functions.labels import fold_predictions
from cardsift.functions.time import utc_hour_start
from cardsift.operators.outputs import route
from cardsift.schemas import STATUS_COLUMNS


def rule_reply_flag(reply: Column) -> Column:
    """1 when the reply body is 'true' ignoring letter case, else 0."""
    return F.when(F.coalesce(F.lower(reply) == F.lit("true"), F.lit(False)), 1).otherwise(0).cast("int")


def apply_external_rules(rule_replies: DataFrame) -> DataFrame:
    """message_id, replied_at and the validity flag of each recorded reply."""
    return rule_replies.select("message_id", "replied_at",
                               rule_reply_flag(F.col("reply")).alias("rule_fraud_status"))


def score_external_model(model_replies: DataFrame, mode: str = "argmax") -> DataFrame:
    """Every model reply with its flag and top score; a reply without
    predictions is kept with null verdicts and ``error = 'no_predictions'``."""
    folded = fold_predictions(F.col("predictions"), mode)
    failed = F.col("predictions").isNull()
    return model_replies.select(
        "message_id", "predicted_at", "model_version",
        folded["flag"].cast("int").alias("ml_fraud_status"),
        folded["top_score"].alias("top_score"),
        F.when(failed, F.lit("no_predictions")).alias("error"))


def label_replies(model_replies: DataFrame, mode: str) -> DataFrame:
    """Replies that carry predictions, with the flag and top score of ``mode``."""
    folded = fold_predictions(F.col("predictions"), mode)
    return (model_replies.where(F.col("predictions").isNotNull())
            .select("message_id", "predicted_at",
                    folded["flag"].cast("int").alias("ml_fraud_status"),
                    folded["top_score"].alias("top_score")))


def label_mode_disagreements(model_replies: DataFrame) -> DataFrame:
    sticky = fold_predictions(F.col("predictions"), "sticky")["flag"].cast("int")
    argmax = fold_predictions(F.col("predictions"), "argmax")["flag"].cast("int")
    return (model_replies.where(F.col("predictions").isNotNull())
            .select("message_id", "predicted_at",
                    sticky.alias("sticky_flag"), argmax.alias("argmax_flag"))
            .where(F.col("sticky_flag") != F.col("argmax_flag")))


def model_version_fraud_rate(model_replies: DataFrame) -> DataFrame:
    flag = fold_predictions(F.col("predictions"), "argmax")["flag"]
    return (model_replies.where(F.col("predictions").isNotNull())
            .groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("replies"), F.count_if(flag == 1).alias("fraud"))
            .withColumn("fraud_rate", F.col("fraud") / F.col("replies")))


def latest_rule_verdicts(rule_replies: DataFrame) -> DataFrame:
    """message_id and the rule verdict of its latest reply; ties give 0."""
    flag = rule_reply_flag(F.col("reply"))
    latest = F.max(F.struct(F.col("replied_at"), (1 - flag).alias("invalid")))
    return (rule_replies.groupBy("message_id").agg(latest.alias("_l"))
            .select("message_id", (1 - F.col("_l.invalid")).cast("int").alias("rule_fraud_status")))


def latest_model_verdicts(model_replies: DataFrame, mode: str = "sticky") -> DataFrame:
    """message_id and the model verdict of its latest reply with
    predictions; ties give 1 when any tied reply gives 1."""
    labelled = label_replies(model_replies, mode)
    latest = F.max(F.struct(F.col("predicted_at"), F.col("ml_fraud_status")))
    return (labelled.groupBy("message_id").agg(latest.alias("_l"))
            .select("message_id", F.col("_l.ml_fraud_status").cast("int").alias("ml_fraud_status")))


def answer_from_records(transactions: DataFrame, rule_replies: DataFrame,
                        model_replies: DataFrame, mode: str = "sticky") -> DataFrame:
    """Screen transactions with recorded replies in place of the services.

    A missing rule reply means invalid. When the latest model reply holds no
    predictions, or none exists, the call failed: the model verdict is null
    and the route ``scoring_error``. Repeated transactions are kept. Only replies
    to the given transactions are aggregated, so a small batch stays cheap."""
    asked = transactions.select("message_id").distinct()
    rule_replies = rule_replies.join(asked, "message_id", "left_semi")
    model_replies = model_replies.join(asked, "message_id", "left_semi")
    flag = fold_predictions(F.col("predictions"), mode)["flag"].cast("int")
    # A null flag is the smallest, so among tied replies it counts only alone.
    model = (model_replies.groupBy("message_id")
             .agg(F.max(F.struct("predicted_at", flag.alias("flag")))["flag"].alias("ml_fraud_status")))
    joined = (transactions.join(latest_rule_verdicts(rule_replies), "message_id", "left")
              .join(model, "message_id", "left"))
    status = joined.select(
        "message_id", "amount", "category", "longitude", "latitude",
        F.col("cardNo").alias("cc_number"), F.col("dateTime").alias("trans_date_and_time"),
        "ml_fraud_status", F.coalesce("rule_fraud_status", F.lit(0)).alias("rule_fraud_status"))
    return status.withColumn("route", F.when(F.col("ml_fraud_status").isNull(), F.lit("scoring_error"))
                             .otherwise(route()))


def distinct_transactions(parsed: DataFrame) -> DataFrame:
    """One parsed row per message id (copies of an id are identical)."""
    return parsed.dropDuplicates(["message_id"])


def replay_recorded_verdicts(parsed: DataFrame, rule_replies: DataFrame,
                             model_replies: DataFrame, mode: str = "sticky") -> DataFrame:
    """Status rows and routes rebuilt from recorded replies, one per distinct
    parsed message that has both a rule reply and a model reply."""
    rule = latest_rule_verdicts(rule_replies)
    model = latest_model_verdicts(model_replies, mode)
    joined = distinct_transactions(parsed).join(rule, "message_id").join(model, "message_id")
    status = joined.select(
        "message_id", "amount", "category", "longitude", "latitude",
        F.col("cardNo").alias("cc_number"), F.col("dateTime").alias("trans_date_and_time"),
        "ml_fraud_status", "rule_fraud_status")
    return status.select("message_id", *STATUS_COLUMNS, route().alias("route"))


def reply_coverage(parsed: DataFrame, rule_replies: DataFrame,
                   model_replies: DataFrame) -> DataFrame:
    """Per distinct parsed id: rule replies and model replies with predictions."""
    ids = parsed.select("message_id").distinct()
    rules_n = rule_replies.groupBy("message_id").agg(F.count(F.lit(1)).alias("rule_replies"))
    models_n = (model_replies.where(F.col("predictions").isNotNull())
                .groupBy("message_id").agg(F.count(F.lit(1)).alias("model_replies")))
    return (ids.join(rules_n, "message_id", "left").join(models_n, "message_id", "left")
            .select("message_id",
                    F.coalesce("rule_replies", F.lit(0)).cast("bigint").alias("rule_replies"),
                    F.coalesce("model_replies", F.lit(0)).cast("bigint").alias("model_replies")))


def rule_reply_disagreements(rule_replies: DataFrame) -> DataFrame:
    flag = rule_reply_flag(F.col("reply"))
    return (rule_replies.groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("replies"),
                 F.count_if(flag == 1).alias("valid_replies"),
                 F.max("replied_at").alias("last_replied_at"))
            .where((F.col("valid_replies") > 0) & (F.col("valid_replies") < F.col("replies"))))


def rules_vs_service(example_verdicts: DataFrame, rule_replies: DataFrame) -> DataFrame:
    """Agreement table of example-rule verdicts (message_id,
    rule_fraud_status per distinct message) against the service's latest
    verdicts."""
    service = latest_rule_verdicts(rule_replies).withColumnRenamed("rule_fraud_status", "service_flag")
    return (example_verdicts.withColumnRenamed("rule_fraud_status", "example_flag")
            .join(service, "message_id")
            .groupBy("example_flag", "service_flag")
            .agg(F.count(F.lit(1)).alias("messages")))


def rule_reply_outcome(http_status: Column, reply: Column) -> Column:
    """'transport_failure' (no reply), 'error_status' (HTTP 400 or above),
    'valid' (the body is true in any case) or 'invalid'."""
    return (F.when(http_status.isNull() | reply.isNull(), F.lit("transport_failure"))
            .when(http_status >= 400, F.lit("error_status"))
            .when(rule_reply_flag(reply) == 1, F.lit("valid"))
            .otherwise(F.lit("invalid")))


def rule_service_health(rule_replies: DataFrame) -> DataFrame:
    """Rule-service replies per UTC hour of reply and outcome."""
    outcome = rule_reply_outcome(F.col("http_status"), F.col("reply"))
    return (rule_replies.groupBy(utc_hour_start(F.col("replied_at")).alias("hour_start"),
                                 outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("replies")))
