"""The published star schema: candidate facts and the constituency dimension.

``results_flat`` holds one row per candidate with the constituency totals
repeated on each row. The published model splits it into

* ``resultats`` (facts): one row per flat row, never deduplicated;
* ``circonscriptions`` (dimension): one row per code, each attribute the
  independent maximum over that code's rows, turnout recomputed.

Every election question joins the two on ``code_circ``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.functions.columns import turnout

RESULT_COLUMNS = [
    "code_circ",
    "nom_candidat",
    "nom_parti",
    "voix_obtenues",
    "pourcentage",
    "est_elu",
    "page_source",
]

CONSTITUENCY_COLUMNS = [
    "code_circ",
    "nom_circ",
    "nom_region",
    "nb_bv",
    "nb_inscrits",
    "nb_votants",
    "suf_exprimes",
    "taux_participation",
]


def build_results(flat: DataFrame, *keys: str) -> DataFrame:
    """Project the candidate fact table; repeats, case and NULLs are kept as they are.

    ``keys`` are further columns that a code is only unique within, such as the report.
    """
    return flat.select(
        *keys,
        F.col("code_circ").cast("bigint").alias("code_circ"),
        "nom_candidat",
        F.col("parti").alias("nom_parti"),
        F.col("voix_obtenues").cast("bigint").alias("voix_obtenues"),
        F.col("pourcentage").cast("double").alias("pourcentage"),
        "est_elu",
        F.col("page_source").cast("bigint").alias("page_source"),
    )


def build_constituencies(flat: DataFrame, *keys: str) -> DataFrame:
    """One row per code (and ``keys``): the largest value of each attribute, taken independently.

    Values from different rows can mix (a row carrying a neighbour's totals
    wins if it is larger); repeats do not change the result. The aggregate is
    partial on the map side, so a code holding a large share of the rows costs
    one row per task in the shuffle.
    """
    agg = flat.groupBy(*keys, F.col("code_circ").cast("bigint").alias("code_circ")).agg(
        F.max("nom_circ").alias("nom_circ"),
        F.max("region").alias("nom_region"),
        F.max("nb_bv").cast("bigint").alias("nb_bv"),
        F.max("inscrits").cast("bigint").alias("nb_inscrits"),
        F.max("votants").cast("bigint").alias("nb_votants"),
        F.max("suf_exprimes").cast("bigint").alias("suf_exprimes"),
    )
    return agg.withColumn("taux_participation", turnout("nb_votants", "nb_inscrits"))


def results_with_constituency(flat: DataFrame) -> DataFrame:
    """Each candidate row joined to its constituency row (inner equi-join on code).

    Both sides derive from the same flat table, so every fact code has a
    dimension row. The dimension is one row per code; adaptive execution turns
    the join into a broadcast at run time when the dimension is measured small
    and otherwise keeps the sort-merge join, splitting skewed codes.
    """
    facts = build_results(flat)
    dim = build_constituencies(flat)
    return facts.join(dim, "code_circ", "inner").select(*RESULT_COLUMNS, *CONSTITUENCY_COLUMNS[1:])


# Reference SQL (DuckDB) for the three model tables, over a view ``results_flat``.
BUILD_RESULTS_SQL = """
SELECT code_circ, nom_candidat, parti AS nom_parti, voix_obtenues, pourcentage, est_elu, page_source
FROM results_flat
"""

BUILD_CONSTITUENCIES_SQL = """
WITH c AS (
  SELECT code_circ, max(nom_circ) AS nom_circ, max(region) AS nom_region, max(nb_bv) AS nb_bv,
         max(inscrits) AS nb_inscrits, max(votants) AS nb_votants, max(suf_exprimes) AS suf_exprimes
  FROM results_flat GROUP BY code_circ
)
SELECT *, CASE WHEN nb_inscrits <> 0 THEN round(100.0 * nb_votants / nb_inscrits * 100) / 100 END AS taux_participation
FROM c
"""

RESULTS_WITH_CONSTITUENCY_SQL = f"""
WITH r AS ({BUILD_RESULTS_SQL}), c AS ({BUILD_CONSTITUENCIES_SQL})
SELECT r.*, c.nom_circ, c.nom_region, c.nb_bv, c.nb_inscrits, c.nb_votants, c.suf_exprimes, c.taux_participation
FROM r JOIN c USING (code_circ)
"""
