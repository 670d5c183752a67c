"""Transactions that the rule service leaves unanswered.

Topic and replies are two streams that arrive in any order, so what is known of each
message is kept in the state: when it was published, and when the first answer came.
Each micro-batch hands on the messages whose knowledge changed, keyed by batch id; a
restart from the checkpoint replaces its last batch and neither loses nor doubles one.
"""

from pyspark.sql import DataFrame, functions as F

from cardsift.operators import ingest

LIMIT_SECONDS = 600


def answer_times(messages: DataFrame, rule_replies: DataFrame) -> DataFrame:
    """Per message id: publish time, card and amount if it parses, its first answer and its latest reply.

    Works on streams (a running aggregate) or on tables. A reply without a body is
    a failed call and no answer."""
    accepted = F.col("reason").isNull()
    asked = ingest.classify_messages(messages).select(
        "message_id", "publish_time", F.when(accepted, F.col("cardNo")).alias("cc_number"), F.when(accepted, F.col("amount")).alias("amount"))
    replied = rule_replies.select(
        "message_id", "replied_at", F.when(F.col("reply").isNotNull(), F.col("replied_at")).alias("answered_at"))
    return (asked.unionByName(replied, allowMissingColumns=True).groupBy("message_id")
            .agg(F.max("publish_time").alias("publish_time"), F.max("cc_number").alias("cc_number"),
                 F.max("amount").alias("amount"), F.min("answered_at").alias("answered_at"), F.max("replied_at").alias("replied_at")))


def unanswered(answers: DataFrame, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """The transactions of ``answer_times`` without an answer within the limit.

    A message is judged once both the topic and the replies have passed its limit;
    until then a missing answer may only be on its way."""
    due = F.timestamp_micros(F.unix_micros("publish_time") + limit_seconds * 1_000_000)
    passed = answers.agg(F.max("publish_time").alias("p"), F.max("replied_at").alias("r"))
    both = passed.select(F.when(F.col("p").isNotNull() & F.col("r").isNotNull(), F.least("p", "r"))).scalar()
    return answers.where(F.col("cc_number").isNotNull() & (due < both) & F.coalesce(F.col("answered_at") > due, F.lit(True))).select(
        "message_id", "publish_time", "cc_number", "amount")
