"""Report ingest: a hand-traced grid, number parsing, region decoding and legacy rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from scrutin.operators.model import build_constituencies

CELLS_SCHEMA = "doc_id string, page int, row_idx int, cells array<string>"


def grid_row(page, row, **cells):
    values = [None] * 16
    for k, v in cells.items():
        values[int(k[1:])] = v
    return ("D1", page, row, values)


# An invented one-report grid; NULL cells are omitted.
GRID = [
    grid_row(1, 1, c0="REGI", c1="CIRCONSCRIPTION"),
    grid_row(1, 2, c0="TOTAL", c4="12 000", c12="TOTAL"),
    grid_row(1, 3, c0="A\nW\nA\nN", c1="001", c2="ALPHA", c4="1 000", c8="480", c11="P1", c12="CAND A", c13="300", c15="ELU(E)"),
    grid_row(1, 4, c12="CAND B", c13="170"),
    grid_row(1, 5, c1="", c4="2 000", c8="900", c11="P2", c12="CAND C", c13="600", c15="ELU(E)"),
    grid_row(1, 6, c11="P1", c12="CAND D", c13="200"),
    grid_row(2, 1, c1="002", c2="BETA", c4="2 000", c8="900", c11="P3", c12="CAND E", c13="90"),
    grid_row(2, 2, c1="", c11="P1", c12="CAND F", c13="5 000", c15="ELU(E)"),
    grid_row(3, 1, c0="O\nR\nO\nP", c1="003", c2="GAMMA", c4="9 000", c8="6 000", c11="P2", c12="CAND G", c13="950"),
    grid_row(3, 2, c11="P3", c12="XY", c13="5"),
]
RULES = [("NAWA", "NAWA"), ("PORO", "PORO")]


def _records(df):
    return {
        r["nom_candidat"]: (r["region"], r["code_circ"], r["nom_circ"], r["inscrits"], r["est_elu"], r["parti"])
        for r in df.collect()
    }


def _parse_reference(raw):
    """The number rule stated directly in Python."""
    import re

    if raw is None:
        return 0.0
    s = re.sub(r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000%]", "", raw).replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return 0.0
    v = float(s)
    return v if v not in (float("inf"), float("-inf")) else 0.0


def test_place_rule_and_options(spark):
    from scrutin.operators.places import place_predicate

    names = ["KONA, COMMUNE", "DIKONA, SOUS-PREFECTURE", "TA'FENDI, COMMUNE", "ÉKONA COMMUNE", "LONGNAME VILLAGE"]
    df = spark.createDataFrame([(n,) for n in names], "nom_circ string")

    def hits(term, **kw):
        return sorted(r.nom_circ for r in df.filter(place_predicate("nom_circ", term, **kw)).collect())

    assert hits("kona") == ["KONA, COMMUNE"]  # short terms match the start of a name
    assert hits("kona", mode="contains") == ["DIKONA, SOUS-PREFECTURE", "KONA, COMMUNE", "ÉKONA COMMUNE"]
    assert hits("ta'fendi") == ["TA'FENDI, COMMUNE"]  # the part after the apostrophe
    assert hits("longname") == ["LONGNAME VILLAGE"]
    assert hits("ekona", accents=False) == ["ÉKONA COMMUNE"]


def test_sentences_of_a_shared_place_name(spark, monkeypatch):
    from scrutin.operators import analytics

    # Made-up results: one constituency name with three codes, and one of its own.
    monkeypatch.setattr(analytics, "LISTED_WINNERS", 2)
    schema = (
        "region string, code_circ bigint, nom_circ string, nb_bv bigint, inscrits bigint, votants bigint, suf_exprimes bigint, taux_participation double, "
        "parti string, nom_candidat string, voix_obtenues bigint, pourcentage double, est_elu string, page_source bigint"
    )
    row = lambda code, place, who, votes, won: ("NORD", code, place, 1, 100, 50, 50, 50.0, "P", who, votes, 12.5, won, 1)
    flat = [row(1, "ZORBO", "AKA", 10, "OUI"), row(2, "ZORBO", "BLE", 30, "OUI"), row(3, "ZORBO", "CHO", 20, "OUI"), row(3, "ZORBO", "DA", 5, "NON"), row(4, "ALVO", "EBA", 9, "OUI")]
    rows = analytics.result_sentences(spark.createDataFrame(flat, schema)).collect()
    assert sum(r.kind == "row" for r in rows) == 5
    (place,) = [r.sentence for r in rows if r.kind == "place"]
    assert place == "À ZORBO, 3 circonscriptions portent ce nom ; élus : BLE (P, NORD, 30 voix), CHO (P, NORD, 20 voix) et 1 autre(s)."
    assert "AKA (P) a obtenu 10 voix (12,50 %) dans la circonscription ZORBO (région NORD) et est élu(e) ; participation : 50,00 %." in {r.sentence for r in rows}
