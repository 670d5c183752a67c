"""Model verdicts.

``score_model`` applies any scorer -- a function from a status DataFrame to
a fraud probability Column -- and sets ``ml_fraud_status``. The default is
this library's fixed example scorer; ``cardsift.operators.model`` supplies a
trained MLlib classifier with the same interface.
"""

from pyspark.sql import Column, DataFrame, functions as F

from cardsift.functions.labels import fold_predictions
from cardsift.functions.time import event_time, utc_hour
from cardsift.schemas import MODEL_INPUTS

# Example scorer: z = amount / 256 - 3, plus 4 for a fuel-station purchase
# made before 04:00 UTC; fraud when z > 0.
SCORE_AMOUNT_SCALE = 256.0
SCORE_OFFSET = 3.0
NIGHT_BONUS = 4.0
NIGHT_CATEGORY = "fuel_station"
NIGHT_END_HOUR = 4


def example_logit(amount: Column, category: Column, time_text: Column) -> Column:
    when = event_time(time_text)
    night = (category == NIGHT_CATEGORY) & when.isNotNull() & (utc_hour(when) < NIGHT_END_HOUR)
    return (amount / SCORE_AMOUNT_SCALE - SCORE_OFFSET
            + F.when(F.coalesce(night, F.lit(False)), NIGHT_BONUS).otherwise(0.0))


def example_scorer(status: DataFrame) -> DataFrame:
    """Adds ``score`` (fraud probability) and ``ml_fraud_status`` from the
    example logit."""
    z = example_logit(F.col("amount"), F.col("category"), F.col("trans_date_and_time"))
    return (status.withColumn("_z", z)
            .withColumn("score", 1.0 / (1.0 + F.exp(-F.col("_z"))))
            # NaN compares as the greatest number, but is no sign of fraud.
            .withColumn("ml_fraud_status", F.when((F.col("_z") > 0) & ~F.isnan("_z"), 1).otherwise(0).cast("int"))
            .drop("_z"))


def score_model(status: DataFrame, scorer=None) -> DataFrame:
    """Scores every status row, whatever its rule verdict; only
    ``ml_fraud_status`` changes and ``score`` is added."""
    scorer = example_scorer if scorer is None else scorer
    return scorer(status)


def model_features(status: DataFrame) -> DataFrame:
    """message_id and the six model inputs in the model's order."""
    return status.select("message_id", *MODEL_INPUTS)


def select_label(replies: DataFrame, mode: str = "argmax",
                 predictions: str = "predictions") -> DataFrame:
    """Adds ``ml_fraud_status`` and ``top_score`` from a label/score list;
    both are null when the list is null. See ``functions.labels``."""
    folded = fold_predictions(F.col(predictions), mode)
    return (replies.withColumn("_fold", folded)
            .withColumn("ml_fraud_status", F.col("_fold.flag").cast("int"))
            .withColumn("top_score", F.col("_fold.top_score"))
            .drop("_fold"))
