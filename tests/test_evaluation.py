"""Answer scoring: small cases of the rule cascade, number extraction, latency and the run report."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scrutin.operators import evaluation as EV
from scrutin.sources.tables import read_table

ITEMS = "run string, item_id bigint, question string, expected string, response string, intent string, latency_ms double, error string"
WORDS = {"clarify": ["preciser", "quelle circonscription"], "refusal": ["je ne peux pas"], "margin_word": ["ecart"]}


def _score(spark, expected, response):
    df = spark.createDataFrame([("r", 1, "q", expected, response, "SQL", 1000.0, None)], ITEMS)
    row = EV.score_answers(df, WORDS).first()
    return row.score, row.rule


@pytest.mark.parametrize(
    "expected,response,score",
    [
        ("518 bulletins nuls", "518", 0.8),
        ("518 bulletins nuls", "aucune idée", 1.0),
        ("oui", "il est élu", 1.0),
        ("oui", "peut-être", 0.0),
        ("", "x", -1.0),
        ("nan", "x", -1.0),
        (None, "x", -1.0),
        ("Préciser la circonscription", "Pouvez-vous préciser la circonscription ?", 1.0),
        ("Préciser la circonscription", "Voici les résultats", 0.5),
        ("Je ne peux pas répondre", "Je ne peux pas répondre à cette demande (guardrail).", 1.0),
        ("15 candidats", "D'après les résultats, 15 candidats.", 1.0),
        ("25 circonscriptions", "25circonscriptions", 1.0),
        ("Non, il n'est pas élu", "Il n'est pas élu.", 1.0),
        ("taux de participation 16,06%", "le taux est de 16.06 %", 0.8),
        ("DRIRU IBOU élu avec 55 240 voix", "DRIRU IBOU a 55240 voix", 1.0),
        ("écart de 6225 voix", "écartde6225voix", 1.0),
    ],
)
def test_cascade_cases(spark, expected, response, score):
    got, _ = _score(spark, expected, response)
    assert got == pytest.approx(score)


def test_numbers_as_strings(spark):
    df = spark.createDataFrame([("r", 1, "q", "10 675 voix (85,37%)", "85.37 et 10675", None, None, None)], ITEMS)
    row = EV.match_numbers(df).first()
    assert row.expected_numbers == ["10675", "85,37"]
    assert row.shared == ["10675"]


def test_latency_and_guardrail(spark):
    rows = [
        ("r", 1, "q", "a", "a", "SQL", 1500.0, None),
        ("r", 2, "q", "a", "a", "BLOCKED", 6000.0, None),
        ("r", 3, "q", "a", "a", "SQL", 12000.0, None),
        ("r", 4, "q", "a", None, None, None, "timeout"),
        ("r", 5, "q", " None ", "a", "SQL", 100.0, None),
    ]
    got = {r.item_id: (r.latency_score, r.guardrail_score) for r in EV.latency_scores(spark.createDataFrame(rows, ITEMS)).collect()}
    assert got == {1: (1.0, None), 2: (0.5, 1.0), 3: (0.0, None)}


def test_run_report(spark):
    rows = [("r1", i, "q", "15 candidats", "15 candidats" if i < 30 else "rien", "SQL", 1000.0, None) for i in range(40)]
    rows += [("r1", 100, "q", "", "x", "SQL", 1.0, None), ("r1", 101, "q", "x", None, None, None, "boom")]
    rep = EV.evaluation_report(EV.score_answers(spark.createDataFrame(rows, ITEMS), WORDS)).first()
    assert (rep.n_correct, rep.n_incorrect, rep.n_skipped, rep.n_errors) == (30, 10, 1, 1)
    assert rep.accuracy == pytest.approx(0.75)
    assert rep.adjusted_accuracy == pytest.approx(30 / 20)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aéÉè -_.,;:!?°()'\"ç  Xyz0", max_size=12), min_size=1, max_size=20))
def test_normalisation_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(EV.normalize(F.col("t")).alias("a"))
    rows = once.select("a", EV.normalize(F.col("a")).alias("b")).collect()
    for r in rows:
        assert r.a == r.b
        assert not any(ch.isspace() for ch in r.a)


def test_runs_compared_with_the_run_before(spark):
    # Made-up items: run, item, question, expected answer, error, score.
    rows = [
        ("a", 1, "q1", "x", None, 1.0), ("a", 2, "q1", "x", None, 0.6), ("a", 3, "q2", "x", None, 0.5), ("a", 4, "q3", "x", None, 0.8),
        ("b", 5, "q1", "x", None, 0.5), ("b", 6, "q2", "x", None, 0.8), ("b", 7, "q3", "x", "timeout", None), ("b", 8, None, "x", None, 1.0),
        ("B", 9, "q1", " nan", None, 1.0),
        ("c", 10, "q1", "x", None, 0.0), ("c", 11, "q3", "x", None, 1.0),
    ]
    scored = spark.createDataFrame(rows, "run string, item_id bigint, question string, expected string, error string, score double")
    want = {
        ("b", "q1", "a", 2, 1, 0.8, 0.5, "worse"),
        ("b", "q2", "a", 1, 1, 0.5, 0.8, "better"),
        ("c", "q1", "b", 1, 1, 0.5, 0.0, "same"),
    }
    for df in (scored, scored.orderBy("score"), scored.repartition(5).unionByName(scored)):
        assert set(map(tuple, EV.compare_runs(df).collect())) == want


def test_comparison_covers_all_neighbouring_runs(spark, small_dir):
    from scrutin.plans import evaluation

    rows = evaluation.compare_evaluation_runs(spark, small_dir).collect()
    items = evaluation.score_answers(spark, small_dir).toPandas()
    runs = sorted(read_table(spark, small_dir, "eval_items").toPandas()["run"].unique())
    assert rows and all(r.previous_run == runs[runs.index(r.run) - 1] for r in rows)
    assert all(r.items_after <= ((items["run"] == r.run) & (items["question"] == r.question)).sum() for r in rows)
