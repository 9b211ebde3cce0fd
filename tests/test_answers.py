"""Fallback intent model (held-out accuracy) and the batch retrieval context."""

from __future__ import annotations
from scrutin.plans import questions
from scrutin.sources.tables import read_table


def test_batch_contexts_name_the_place_that_was_asked(spark, mid_dir):
    rows = questions.answer_context_batch(spark, mid_dir).select("question_id", "context").collect()
    names = {r[0].lower() for r in read_table(spark, mid_dir, "passages").select("circonscription").distinct().collect() if r[0] and len(r[0]) > 4}
    asked = found = 0
    for r in rows:
        before, question = r.context.rsplit("Question : ", 1)
        places = [n for n in names if n in question.lower()]
        asked += bool(places)
        found += any(n in before.lower() for n in places)
    assert asked > 20 and found / asked > 0.5


def test_searches_are_done_before_texts_are_joined(spark, small_dir):
    # What a search shuffles must not lie on disk beside the texts.
    plan = questions.answer_context_batch(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "CartesianProduct" not in plan
