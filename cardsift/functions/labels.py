"""Reading a model's label/score list as a fraud flag.

Both folds scan the list in order with a running best score that starts at 0
and is replaced only by a strictly greater score. Entries with a null label
or score are skipped. A label means fraud when, lower-cased and untrimmed, it
is ``1``.

* ``argmax``: the flag belongs to the entry holding the best score, so the
  earliest entry reaching the top score decides; no positive score gives 0.
* ``sticky``: once an entry labelled fraud becomes the best, the flag stays 1
  even when a later entry overtakes it.
"""

from pyspark.sql import Column, functions as F

MODES = ("argmax", "sticky")


def is_fraud_label(label: Column) -> Column:
    return F.lower(label) == F.lit("1")


def fold_predictions(predictions: Column, mode: str = "argmax") -> Column:
    """STRUCT<flag INT, top_score DOUBLE>; null when the list is null."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    entries = F.filter(predictions, lambda e: e["label"].isNotNull() & e["score"].isNotNull())
    start = F.struct(F.lit(0).alias("flag"), F.lit(0.0).alias("top_score"))

    def step(acc: Column, e: Column) -> Column:
        fraud = F.when(is_fraud_label(e["label"]), 1).otherwise(0)
        flag = fraud if mode == "argmax" else F.greatest(acc["flag"], fraud)
        return F.when(e["score"] > acc["top_score"],
                      F.struct(flag.alias("flag"), e["score"].alias("top_score"))
                      ).otherwise(acc)

    return F.aggregate(entries, start, step)
