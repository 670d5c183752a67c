"""All stages of the corpus pipeline over a small table made up for the test."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_documents_with_odd_rows_become_sequences(spark, scratch_dir):
    rng = np.random.default_rng(6)
    text = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), int(rng.integers(2, 9)))) for _ in range(n))
    rows = [(i, text(150), "en", "s") for i in range(60)]
    passage = text(80)
    rows += [(100, f"{text(120)} {passage}", "en", None), (101, f"{passage} {text(120)}", "en", "s"),
             (102, rows[0][1], "en", "s"), rows[1], (103, None, "en", "s"), (104, "", None, "s"), (105, text(5), "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(
        {name: F.lit(1) for name in ("removed", "first_docs", "n", "component_id", "length")})
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in found) == [*range(60), 100, 101]
    lengths = {r.doc_id: r.length for r in found}
    assert lengths[101] < 0.75 * lengths[100]
