import pytest

from cardsift.operators import scoring
from cardsift.schemas import PREDICTIONS
from tests import brute_force as bf


def _e(label, score):
    return {"label": label, "score": score}


CASES = [
    ([_e("0", 0.9), _e("1", 0.1)], (0, 0.9), (0, 0.9)),
    ([_e("1", 0.1), _e("0", 0.9)], (1, 0.9), (0, 0.9)),
    ([_e("0", 0.1), _e("1", 0.9)], (1, 0.9), (1, 0.9)),
    ([_e("1", 0.9), _e("0", 0.1)], (1, 0.9), (1, 0.9)),
    ([_e("0", 0.5), _e("1", 0.5)], (0, 0.5), (0, 0.5)),
    ([_e("1", 0.5), _e("0", 0.5)], (1, 0.5), (1, 0.5)),
    ([], (0, 0.0), (0, 0.0)),
    ([_e("0", 0.0), _e("1", 0.0)], (0, 0.0), (0, 0.0)),
    ([_e(" 1", 0.9), _e("0", 0.1)], (0, 0.9), (0, 0.9)),
    ([_e("1", None), _e(None, 0.7), _e("0", 0.2)], (0, 0.2), (0, 0.2)),
    ([_e("1", -0.5)], (0, 0.0), (0, 0.0)),
    (None, (None, None), (None, None)),
]


@pytest.mark.parametrize("predictions,sticky,argmax", CASES)
def test_label_folds(spark, predictions, sticky, argmax):
    df = spark.createDataFrame([("m", predictions)], f"message_id string, predictions {PREDICTIONS.simpleString()}")
    for mode, want in (("sticky", sticky), ("argmax", argmax)):
        [r] = scoring.select_label(df, mode).collect()
        assert (r.ml_fraud_status, r.top_score) == want
        assert bf.fold(predictions, mode) == want
