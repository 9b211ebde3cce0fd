"""Matching a place term to constituency names.

The term is a scalar, so the rule that applies is chosen on the driver and the
result is an ordinary column predicate: it is pushed into the scan when the
column comes straight from Parquet and stays inside generated code.

Rule (first that applies; case is ignored):

1. the term contains a comma: names containing the part before it;
2. it contains an apostrophe: names containing the part after it;
3. it has at most 5 letters: names starting with the term followed by ',' or ' ';
4. otherwise names containing the term.

The term is first trimmed and cut before its first non-ASCII letter, so a term
typed with accents still matches names written with or without them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.operators.model import BUILD_CONSTITUENCIES_SQL, build_constituencies


def clean_place_term(term: str) -> str:
    """Trim and cut before the first letter outside ASCII."""
    t = term.strip()
    for i, ch in enumerate(t):
        if ch.isalpha() and ord(ch) > 127:
            return t[:i]
    return t


# Accented capitals and lower-case letters folded by ``fold_accents`` matching.
FOLD_FROM = "ÀÂÄÉÈÊËÎÏÔÖÙÛÜÇàâäéèêëîïôöùûüç"
FOLD_TO = "AAAEEEEIIOOUUUCaaaeeeeiioouuuc"


def fold_accents(c: Column) -> Column:
    """Drop the common French accents (names are often typed without them)."""
    return F.translate(c, FOLD_FROM, FOLD_TO)


def place_predicate(name: Column | str, term: str, mode: str = "rule", accents: bool = True) -> Column:
    """Column that is true when the constituency name matches ``term``.

    ``mode='rule'`` applies the place rule above; ``mode='contains'`` matches
    any name containing the term (it also finds short names in mid-string).
    ``accents=False`` compares with accents folded on both sides.
    """
    raw = F.col(name) if isinstance(name, str) else name
    if not accents:
        raw = fold_accents(raw)
        term = term.translate(str.maketrans(FOLD_FROM, FOLD_TO))
    col = F.lower(raw)
    if mode == "contains":
        return F.coalesce(col.contains(term.strip().lower()), F.lit(False))
    if mode != "rule":
        raise ValueError("mode must be 'rule' or 'contains'")
    t = clean_place_term(term)
    if "," in t:
        return F.coalesce(col.contains(t.split(",", 1)[0].lower()), F.lit(False))
    if "'" in t:
        return F.coalesce(col.contains(t.split("'", 1)[1].lower()), F.lit(False))
    if len(re.findall(r"[A-Za-z]", t)) <= 5:
        low = t.lower()
        return F.coalesce(col.startswith(low + ",") | col.startswith(low + " "), F.lit(False))
    return F.coalesce(col.contains(t.lower()), F.lit(False))


def default_place_term(constituencies: DataFrame) -> str | None:
    """The text before the first comma of the most frequent constituency name.

    Ties go to the smallest name in binary order. One small aggregate; only
    the single winning value reaches the driver.
    """
    row = (
        constituencies.filter(F.col("nom_circ").isNotNull())
        .groupBy("nom_circ")
        .count()
        .orderBy(F.desc("count"), F.asc("nom_circ"))
        .select(F.substring_index("nom_circ", ",", 1).alias("term"))
        .first()
    )
    return None if row is None else row["term"]


def match_place(flat: DataFrame, term: str | None = None, mode: str = "rule", accents: bool = True) -> DataFrame:
    """Constituencies (code and name) a place term refers to; namesakes are all returned."""
    circ = build_constituencies(flat)
    if term is None:
        term = default_place_term(circ)
    if term is None:
        return circ.select("code_circ", "nom_circ").limit(0)
    return circ.filter(place_predicate("nom_circ", term, mode, accents)).select("code_circ", "nom_circ")


# DuckDB: the default term and the place rule written as SQL over a relation
# ``c`` (the constituency dimension) and a one-row relation ``pt(term)``.
PLACE_TERM_SQL = f"""
pt AS (
  SELECT split_part(nom_circ, ',', 1) AS term FROM ({BUILD_CONSTITUENCIES_SQL}) c0
  WHERE nom_circ IS NOT NULL GROUP BY nom_circ ORDER BY count(*) DESC, nom_circ LIMIT 1
),
pt2 AS (SELECT term, regexp_extract(trim(term), '^([^\\pL]|[A-Za-z])*') AS t FROM pt)
"""

PLACE_RULE_SQL = """
CASE
  WHEN contains(pt2.t, ',') THEN contains(lower({name}), lower(split_part(pt2.t, ',', 1)))
  WHEN contains(pt2.t, '''') THEN contains(lower({name}), lower(substr(pt2.t, strpos(pt2.t, '''') + 1)))
  WHEN length(regexp_replace(pt2.t, '[^A-Za-z]', '', 'g')) <= 5
    THEN starts_with(lower({name}), lower(pt2.t) || ',') OR starts_with(lower({name}), lower(pt2.t) || ' ')
  ELSE contains(lower({name}), lower(pt2.t))
END
"""

MATCH_PLACE_SQL = f"""
WITH {PLACE_TERM_SQL}
SELECT c.code_circ, c.nom_circ FROM ({BUILD_CONSTITUENCIES_SQL}) c, pt2
WHERE coalesce({PLACE_RULE_SQL.format(name="c.nom_circ")}, false)
"""
