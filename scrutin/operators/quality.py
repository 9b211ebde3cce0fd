"""Data-quality audits of flat results.

The seat check is the invariant the published tables rely on: every
constituency has exactly one elected row, and codes, winners and the expected
number of seats agree. The other audits profile the table and find the rows a
repair would touch. All are grouped aggregates with map-side partial
aggregation; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.functions.columns import is_oui, round_half_away
from scrutin.operators.model import BUILD_CONSTITUENCIES_SQL


def extraction_profile(flat: DataFrame) -> DataFrame:
    """Distinct regions, distinct codes, rows and elected rows."""
    return flat.agg(
        F.count_distinct("region").alias("n_regions"),
        F.count_distinct("code_circ").alias("n_codes"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_oui()).alias("n_winners"),
    )


def _per_code(flat: DataFrame) -> DataFrame:
    return flat.groupBy("code_circ").agg(
        F.count_if(is_oui()).alias("n_elus"),
        F.max("nom_circ").alias("nom_circ"),
    )


def constituencies_without_winner(flat: DataFrame) -> DataFrame:
    """Codes with no row flagged exactly 'OUI'."""
    return _per_code(flat).filter(F.col("n_elus") == 0).select("code_circ", "nom_circ")


def constituencies_with_many_winners(flat: DataFrame) -> DataFrame:
    """Codes with two or more elected rows (an exact repeat counts twice)."""
    return _per_code(flat).filter(F.col("n_elus") >= 2).select("code_circ", "n_elus")


def validation_verdict(flat: DataFrame, expected_seats: int | None = None) -> DataFrame:
    """Pass or fail the seat check in one row, from a single per-code aggregate."""
    per_code = _per_code(flat)
    out = per_code.agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.coalesce(F.sum("n_elus"), F.lit(0)).cast("bigint").alias("n_winners"),
        F.count_if(F.col("n_elus") == 0).alias("n_without_winner"),
        F.count_if(F.col("n_elus") >= 2).alias("n_many_winners"),
    )
    seats = F.col("n_codes") if expected_seats is None else F.lit(expected_seats).cast("bigint")
    out = out.withColumn("expected_seats", seats.cast("bigint"))
    return out.withColumn(
        "passed",
        (F.col("n_without_winner") == 0)
        & (F.col("n_many_winners") == 0)
        & (F.col("n_codes") == F.col("n_winners"))
        & (F.col("n_winners") == F.col("expected_seats")),
    )


def elected_flag_distribution(flat: DataFrame) -> DataFrame:
    """Rows per exact value of the elected flag (NULL is its own group)."""
    return flat.groupBy("est_elu").agg(F.count(F.lit(1)).alias("n_rows"))


def headline_metrics(flat: DataFrame) -> DataFrame:
    """Constituencies, candidate rows and mean turnout to one decimal.

    One per-code aggregate (the dimension's registered and cast maxima plus a
    row count) feeds one global aggregate, so the table is read once.
    """
    per_code = flat.groupBy("code_circ").agg(
        F.max("inscrits").alias("nb_inscrits"),
        F.max("votants").alias("nb_votants"),
        F.count(F.lit(1)).alias("n"),
    )
    ratio = F.when(F.col("nb_inscrits") != 0, F.lit(100.0) * F.col("nb_votants") / F.col("nb_inscrits"))
    return per_code.agg(
        F.count(F.lit(1)).alias("nb_circs"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("nb_candidats"),
        round_half_away(F.avg(ratio), 1).alias("taux_moyen"),
    )


def winner_flag_mismatches(flat: DataFrame) -> DataFrame:
    """Codes whose elected row does not hold the most votes."""
    return (
        flat.groupBy("code_circ")
        .agg(
            F.max(F.when(is_oui(), F.col("voix_obtenues"))).alias("winner_votes"),
            F.max("voix_obtenues").alias("top_votes"),
            F.count(F.lit(1)).alias("n_candidates"),
            F.count_if(is_oui()).alias("_w"),
        )
        .filter((F.col("_w") > 0) & (F.col("winner_votes") < F.col("top_votes")))
        .select("code_circ", "winner_votes", "top_votes", "n_candidates")
    )


def overflow_winners(flat: DataFrame) -> DataFrame:
    """Elected rows with more votes than their constituency's largest valid-vote count.

    ``target_exists`` says whether the next code, where the repair moves such
    a row, is present. Both lookups are joins to one-row-per-code aggregates.
    """
    per_code = flat.groupBy("code_circ").agg(F.max("suf_exprimes").alias("max_suf"))
    codes = per_code.select(F.col("code_circ").alias("target_code"), F.lit(True).alias("target_exists"))
    rows = (
        flat.filter(is_oui())
        .select("code_circ", "nom_candidat", "voix_obtenues")
        .join(per_code, "code_circ")
        .filter((F.col("max_suf") > 0) & (F.col("voix_obtenues") > F.col("max_suf")))
        .withColumn("target_code", F.col("code_circ") + 1)
    )
    return rows.join(codes, "target_code", "left").select(
        "code_circ",
        "nom_candidat",
        "voix_obtenues",
        "max_suf",
        "target_code",
        F.coalesce("target_exists", F.lit(False)).alias("target_exists"),
    )


# Reference SQL (DuckDB) over a view ``results_flat``.
EXTRACTION_PROFILE_SQL = """
SELECT count(DISTINCT region) AS n_regions, count(DISTINCT code_circ) AS n_codes, count(*) AS n_rows,
       count(*) FILTER (WHERE est_elu = 'OUI') AS n_winners
FROM results_flat
"""

CONSTITUENCIES_WITHOUT_WINNER_SQL = """
SELECT code_circ, max(nom_circ) AS nom_circ FROM results_flat GROUP BY code_circ
HAVING count(*) FILTER (WHERE est_elu = 'OUI') = 0
"""

CONSTITUENCIES_WITH_MANY_WINNERS_SQL = """
SELECT code_circ, count(*) FILTER (WHERE est_elu = 'OUI') AS n_elus FROM results_flat GROUP BY code_circ
HAVING count(*) FILTER (WHERE est_elu = 'OUI') >= 2
"""

VALIDATION_VERDICT_SQL = """
WITH p AS (SELECT code_circ, count(*) FILTER (WHERE est_elu = 'OUI') AS n FROM results_flat GROUP BY code_circ),
s AS (SELECT count(*) AS n_codes, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_winners,
             count(*) FILTER (WHERE n = 0) AS n_without_winner, count(*) FILTER (WHERE n >= 2) AS n_many_winners FROM p)
SELECT n_codes, n_winners, n_without_winner, n_many_winners, n_codes AS expected_seats,
       n_without_winner = 0 AND n_many_winners = 0 AND n_codes = n_winners AND n_winners = n_codes AS passed
FROM s
"""

ELECTED_FLAG_DISTRIBUTION_SQL = "SELECT est_elu, count(*) AS n_rows FROM results_flat GROUP BY est_elu"

HEADLINE_METRICS_SQL = f"""
WITH c AS ({BUILD_CONSTITUENCIES_SQL})
SELECT (SELECT count(*) FROM c) AS nb_circs, (SELECT count(*) FROM results_flat) AS nb_candidats,
       (SELECT round(avg(CASE WHEN nb_inscrits <> 0 THEN 100.0 * nb_votants / nb_inscrits END) * 10) / 10 FROM c) AS taux_moyen
"""

WINNER_FLAG_MISMATCHES_SQL = """
SELECT code_circ, max(voix_obtenues) FILTER (WHERE est_elu = 'OUI') AS winner_votes, max(voix_obtenues) AS top_votes,
       count(*) AS n_candidates
FROM results_flat GROUP BY code_circ
HAVING count(*) FILTER (WHERE est_elu = 'OUI') > 0 AND max(voix_obtenues) FILTER (WHERE est_elu = 'OUI') < max(voix_obtenues)
"""

OVERFLOW_WINNERS_SQL = """
WITH m AS (SELECT code_circ, max(suf_exprimes) AS max_suf FROM results_flat GROUP BY code_circ)
SELECT f.code_circ, f.nom_candidat, f.voix_obtenues, m.max_suf, f.code_circ + 1 AS target_code,
       EXISTS (SELECT 1 FROM m m2 WHERE m2.code_circ = f.code_circ + 1) AS target_exists
FROM results_flat f JOIN m USING (code_circ)
WHERE f.est_elu = 'OUI' AND m.max_suf > 0 AND f.voix_obtenues > m.max_suf
"""
