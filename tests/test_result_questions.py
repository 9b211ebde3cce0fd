"""Answers to result questions against trying every name on every question."""

from __future__ import annotations

import pytest
import regex

from scrutin.functions.ranking import running_count
from scrutin.operators import result_questions as RQ
from scrutin.operators.model import results_with_constituency
from scrutin.plans import questions
from scrutin.sources.tables import read_table

FLAT = (
    "region string, code_circ bigint, nom_circ string, nb_bv bigint, inscrits bigint, votants bigint, bulletins_nuls bigint, suf_exprimes bigint, "
    "blancs_nombre bigint, taux_participation double, blancs_pct double, parti string, nom_candidat string, voix_obtenues bigint, pourcentage double, "
    "est_elu string, page_source bigint"
)


def named_in(question, phrases):
    """Phrases that stand in the question, not inside longer words; ``phrases`` maps them to lower case."""
    edge, low = r"[\p{L}\p{Nd}\-]", question.lower()
    return {p for p, q in phrases.items() if q.strip() and q in low and regex.search(f"(?<!{edge}){regex.escape(q)}(?!{edge})", low)}


def answers_one_by_one(log, rows):
    rows = [(r, r.nom_region or "", (r.nom_circ or "").split(",")[0].strip(), " ".join(r.nom_candidat.split()[:2])) for r in rows]
    phrases = {p: p.lower() for _, *names in rows for p in names}
    last = lambda v: (v is None, v if v is not None else 0)
    key = lambda r: (-r.voix_obtenues, r.code_circ, r.nom_candidat.encode(), (r.nom_parti is None, (r.nom_parti or "").encode()), last(r.pourcentage), last(r.est_elu))
    out = []
    for qid, question in log:
        said = named_in(question or "", phrases)
        covered = [(r, person) for r, region, place, person in rows if region in said or place in said] if said else []
        people = [r for r, person in covered if person in said]
        out += [(qid, i + 1, *r) for i, r in enumerate(sorted(people or [r for r, _ in covered], key=key)[:3])]
    return out


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_equals_trying_every_name(spark, request, tables):
    folder = request.getfixturevalue(tables)
    log = [tuple(r) for r in questions.expand_aliases(spark, folder).select("question_id", "clean_question").collect()]
    rows = results_with_constituency(read_table(spark, folder, "results_flat")).select(*RQ.ANSWER_COLUMNS).distinct().collect()
    want = answers_one_by_one(log, rows)
    got = [tuple(r) for r in questions.answer_result_questions(spark, folder).collect()]
    assert len(want) > 20
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_people_places_and_edges_of_names(spark):
    # Made-up results: region, code, constituency, party, candidate, votes.
    rows = [
        ("NORD", 1, "ZORBO, COMMUNE", "P", "AKA  BLE JEAN", 10),
        ("NORD", 1, "ZORBO, COMMUNE", "Q", "OUR PA", 30),
        ("NORD", 2, "ZORBO-VILLE", "P", "AKA BLE PAUL", 50),
        ("SUD (A)", 3, "NORD", None, "LI", 40),
        ("SUD (A)", 3, "NORD", None, "LI", 40),
    ]
    flat = spark.createDataFrame([(r, c, n, 1, 9, 9, 0, 9, 0, 1.0, 0.0, p, who, v, 1.0, "NON", 1) for r, c, n, p, who, v in rows], FLAT)
    asked = {1: "Zorbo ?", 2: "et zorbo-ville", 3: "aka ble à zorbo", 4: "le nord", 5: "nordique", 6: "à Sud (A)!", 7: "aka ble", 8: None, 9: "li au sud (a)"}
    log = spark.createDataFrame(list(asked.items()), "question_id bigint, clean_question string")
    got = {}
    for r in sorted(RQ.answer_result_questions(log, flat).collect()):
        got.setdefault(r.question_id, []).append((r.code_circ, r.voix_obtenues))
    assert got == {1: [(1, 30), (1, 10)], 2: [(2, 50)], 3: [(1, 10)], 4: [(2, 50), (3, 40), (1, 30)], 6: [(3, 40)], 9: [(3, 40)]}


def test_running_count_over_small_blocks(spark):
    df = spark.createDataFrame([(k, i, (i * 7 + k) % 3 == 0) for k in (1, 2) for i in range(50)], "k int, i int, flag boolean")
    for r in running_count(df, ["k"], ["i"], df["flag"], "n", block=4).collect():
        assert r.n == sum((i * 7 + r.k) % 3 == 0 for i in range(r.i + 1))
