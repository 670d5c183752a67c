"""Physical-plan properties of the screening chain."""

from cardsift.operators import pipeline
from cardsift.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_screening_is_one_stage_without_python_and_parses_once(spark, sf001):
    plan = _plan(pipeline.screen_batch(read_table(spark, sf001, "messages")))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("parseJson") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    df = pipeline.screen_batch(read_table(spark, sf001, "messages"))
    plan = _plan(df)
    assert "ReadSchema: struct<message_id:string,payload:binary>" in plan


def test_card_aggregates_combine_map_side_before_the_shuffle(spark, sf001):
    from cardsift.plans import history_jobs, ingest_jobs
    for job in (ingest_jobs.heavy_hitter_cards_approx, history_jobs.top_fraud_cards,
                history_jobs.card_status_summary, ingest_jobs.count_per_element):
        plan = _plan(job(spark, sf001))
        assert "partial_count" in plan, job.__name__


def test_card_joins_see_one_row_per_card(spark, sf001):
    from cardsift.plans import history_jobs
    plan = _plan(history_jobs.cards_unseen_in_history(spark, sf001))
    # Both sides are aggregated per card before the anti join.
    assert plan.count("HashAggregate") >= 4
    assert "LeftAnti" in plan
