"""Screening with outside rule and model services.

``make_client`` is a picklable factory that runs on the executors; each
partition makes one client and reuses it for all of its rows, instead of a
client per transaction. Only the calls themselves run in Python; request
bodies are built and replies are read by JVM expressions.

* A rule client takes the six-field JSON body and returns the reply text.
  Only ``true`` in any letter case means valid; an exception raised by the
  client fails the task, so Spark retries it.
* A model client takes a dict of the six model inputs and returns a list of
  (label, score) pairs. A call that raises keeps its row with null
  predictions and the error text, so no row silently disappears.
"""

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from cardsift.operators import rules as rules_mod, scoring
from cardsift.operators.outputs import request_body
from cardsift.operators.replies import rule_reply_flag
from cardsift.schemas import MODEL_INPUTS, PREDICTIONS, TRANSACTION


def apply_external_rules(transactions: DataFrame, make_client) -> DataFrame:
    """Status rows (message_id and the eight columns, model verdict 0) with
    the rule verdict of the outside service."""
    bodies = transactions.select("*", request_body().alias("_body"))
    out_schema = T.StructType(list(TRANSACTION.fields) + [T.StructField("_reply", T.StringType())])
    columns = [f.name for f in TRANSACTION.fields]

    def call(batches):
        client = make_client()
        for pdf in batches:
            replies = [client(body) for body in pdf["_body"]]
            yield pdf[columns].assign(_reply=replies)

    replied = bodies.mapInPandas(call, out_schema)
    return replied.select("message_id", *rules_mod.status_columns(rule_reply_flag(F.col("_reply"))))


def call_model_service(status: DataFrame, make_client) -> DataFrame:
    """The status rows with ``predictions`` and ``error`` from the service."""
    out_schema = T.StructType(list(status.schema.fields) + [
        T.StructField("predictions", PREDICTIONS), T.StructField("error", T.StringType())])

    def call(batches):
        client = make_client()
        for pdf in batches:
            predictions, errors = [], []
            for inputs in pdf[MODEL_INPUTS].to_dict("records"):
                try:
                    pairs = client(inputs)
                    predictions.append([{"label": str(l), "score": float(s)} for l, s in pairs])
                    errors.append(None)
                except Exception as exc:  # kept as data: the row stays with its error
                    predictions.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(predictions=pd.Series(predictions, dtype=object),
                             error=pd.Series(errors, dtype=object))

    return status.mapInPandas(call, out_schema)


def score_external_model(status: DataFrame, make_client, mode: str = "argmax") -> DataFrame:
    """Status rows with ``ml_fraud_status`` from the service's label list
    (null when the call failed), ``top_score`` and ``error``."""
    called = call_model_service(status.drop("ml_fraud_status"), make_client)
    labelled = scoring.select_label(called, mode)
    return labelled.drop("predictions")
