"""Election questions as DataFrame operators.

Each operator takes the flat results (one row per candidate) and returns the
answer table. Shared rules:

* a winner is a row whose ``est_elu`` is exactly ``'OUI'``, never the top vote;
* regions and parties match by upper-case literal substring, places by the
  place rule in :mod:`scrutin.operators.places`, codes by equality;
* turnout is 100 * cast / registered, rounded half away from zero, NULL
  without registered voters;
* repeated candidate rows count as separate rows unless a query sums them.

Parameters left as ``None`` take a default computed from the data (the most
common region, the party with most seats, ...). The default is one small
aggregate whose single value comes back to the driver; it then acts as a
literal, so filters on it reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.functions.columns import is_oui, ratio_pct, round_half_away, turnout, upper_contains
from scrutin.functions.ranking import rank_within
from scrutin.operators.model import (
    BUILD_CONSTITUENCIES_SQL,
    RESULTS_WITH_CONSTITUENCY_SQL,
    build_constituencies,
    results_with_constituency,
)
from scrutin.operators.places import PLACE_RULE_SQL, PLACE_TERM_SQL, default_place_term, place_predicate

# ---------------------------------------------------------------------------
# Defaults taken from the data
# ---------------------------------------------------------------------------


def _top_value(df: DataFrame, col: str, where: Column | None = None) -> str | None:
    """The non-NULL value of ``col`` with the most rows (ties: smallest)."""
    if where is not None:
        df = df.filter(where)
    row = (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .count()
        .orderBy(F.desc("count"), F.asc(col))
        .select(col)
        .first()
    )
    return None if row is None else row[0]


def default_region(joined: DataFrame) -> str | None:
    """The region with the most candidate rows."""
    return _top_value(joined, "nom_region")


def default_region_party(joined: DataFrame, region: str | None) -> str | None:
    """Within a region (exact name), the party with the most winner rows."""
    if region is None:
        return None
    return _top_value(joined, "nom_parti", (F.col("nom_region") == region) & is_oui())


def default_winning_party(flat: DataFrame) -> str | None:
    """The party label with the most winner rows nationally."""
    return _top_value(flat, "parti", is_oui())


def default_code(flat: DataFrame) -> int | None:
    row = flat.agg(F.min("code_circ")).first()
    return None if row is None else row[0]


def _place_term(flat: DataFrame, term: str | None) -> str | None:
    return default_place_term(build_constituencies(flat)) if term is None else term


def _region_party(joined: DataFrame, region: str | None, party: str | None) -> tuple[str | None, str | None]:
    if region is None:
        region = default_region(joined)
        if party is None:
            party = default_region_party(joined, region)
    elif party is None:
        party = _top_value(joined, "nom_parti", _contains_or_false("nom_region", region) & is_oui())
    return region, party


def _contains_or_false(col: str, text: str | None) -> Column:
    if text is None:
        return F.lit(False)
    return F.coalesce(upper_contains(col, text), F.lit(False))


# ---------------------------------------------------------------------------
# Lookups and listings
# ---------------------------------------------------------------------------


def winners_by_place(flat: DataFrame, term: str | None = None, limit: int | None = 10) -> DataFrame:
    """Who won in a place: winners of every matching constituency, most votes first."""
    term = _place_term(flat, term)
    j = results_with_constituency(flat)
    cond = place_predicate("nom_circ", term) if term is not None else F.lit(False)
    out = j.filter(cond & is_oui()).orderBy(F.desc("voix_obtenues"), F.asc("code_circ"), F.asc("nom_candidat"))
    if limit is not None:
        out = out.limit(limit)
    return out.select("nom_candidat", "nom_parti", "voix_obtenues", "pourcentage", "nom_circ")


def winner_by_code(flat: DataFrame, code: int | None = None) -> DataFrame:
    """The winner of one constituency, repeated rows summed by name and party."""
    code = default_code(flat) if code is None else code
    return (
        flat.filter((F.col("code_circ") == F.lit(code)) & is_oui())
        .groupBy("nom_candidat", "parti")
        .agg(F.sum("voix_obtenues").alias("voix"))
        .orderBy(F.desc("voix"), F.asc_nulls_last("nom_candidat"), F.asc_nulls_last("parti"))
        .limit(1)
        .select("nom_candidat", F.col("parti").alias("nom_parti"), "voix")
    )


def party_winners_in_region(flat: DataFrame, region: str | None = None, party: str | None = None) -> DataFrame:
    """A party's elected candidates in a region, most votes first."""
    j = results_with_constituency(flat)
    region, party = _region_party(j, region, party)
    cond = _contains_or_false("nom_region", region) & _contains_or_false("nom_parti", party) & is_oui()
    return (
        j.filter(cond)
        .orderBy(F.desc("voix_obtenues"), F.asc("code_circ"), F.asc("nom_candidat"))
        .select("nom_candidat", "nom_parti", "nom_circ", "voix_obtenues", "pourcentage")
    )


def region_winners_with_turnout(flat: DataFrame, region: str | None = None) -> DataFrame:
    """Elected candidates of a region with registered voters, ballots cast and turnout."""
    j = results_with_constituency(flat)
    region = default_region(j) if region is None else region
    return (
        j.filter(_contains_or_false("nom_region", region) & is_oui())
        .orderBy(F.desc("voix_obtenues"), F.asc("code_circ"), F.asc("nom_candidat"))
        .select(
            "nom_candidat",
            "nom_parti",
            "nom_circ",
            "voix_obtenues",
            "pourcentage",
            "nb_inscrits",
            "nb_votants",
            turnout("nb_votants", "nb_inscrits").alias("taux"),
        )
    )


def all_winners(flat: DataFrame) -> DataFrame:
    """Every elected candidate with constituency and region, by region then votes."""
    return (
        results_with_constituency(flat)
        .filter(is_oui())
        .orderBy(F.asc_nulls_last("nom_region"), F.desc("voix_obtenues"), F.asc("code_circ"))
        .select("nom_candidat", "nom_parti", "voix_obtenues", "nom_circ", "nom_region")
    )


def candidates_in_region(flat: DataFrame, region: str | None = None, party: str | None = None) -> DataFrame:
    """All candidates of a region (optionally of one party), winners and losers."""
    j = results_with_constituency(flat)
    region = default_region(j) if region is None else region
    cond = _contains_or_false("nom_region", region)
    if party is not None:
        cond = cond & _contains_or_false("nom_parti", party)
    return (
        j.filter(cond)
        .orderBy(F.asc_nulls_last("nom_circ"), F.asc("code_circ"), F.desc("voix_obtenues"), F.asc("nom_candidat"))
        .select("nom_candidat", "nom_parti", "nom_circ", "voix_obtenues", "pourcentage", "est_elu")
    )


def default_candidate_word(flat: DataFrame) -> str | None:
    """First word of the name on the row with the most votes (ties: smallest name)."""
    row = (
        flat.orderBy(F.desc("voix_obtenues"), F.asc("nom_candidat"))
        .select(F.regexp_extract("nom_candidat", r"^(?U)\s*(\S+)", 1).alias("w"))
        .first()
    )
    return None if row is None else row[0]


def candidate_result(flat: DataFrame, name: str | None = None, code: int | None = None) -> DataFrame:
    """Votes, share and status of candidates whose name contains ``name``."""
    name = default_candidate_word(flat) if name is None else name
    cond = _contains_or_false("nom_candidat", name)
    if code is not None:
        cond = cond & (F.col("code_circ") == F.lit(code))
    return flat.filter(cond).select(
        "code_circ", "nom_candidat", F.col("parti").alias("nom_parti"), "voix_obtenues", "pourcentage", "est_elu"
    )


def constituency_turnout(flat: DataFrame, code: int | None = None) -> DataFrame:
    """Registered voters, ballots cast and turnout of one constituency."""
    code = default_code(flat) if code is None else code
    return (
        build_constituencies(flat)
        .filter(F.col("code_circ") == F.lit(code))
        .select("nom_circ", "nb_inscrits", "nb_votants", F.col("taux_participation").alias("taux"))
    )


def polling_stations(flat: DataFrame, term: str | None = None) -> DataFrame:
    """Polling stations of every constituency whose name contains ``term`` (any case)."""
    circ = build_constituencies(flat)
    term = default_place_term(circ) if term is None else term
    cond = F.coalesce(F.lower("nom_circ").contains(term.lower()), F.lit(False)) if term is not None else F.lit(False)
    return circ.filter(cond).select("code_circ", "nom_circ", "nb_bv")


def spoiled_ballots(flat: DataFrame, code: int | None = None) -> DataFrame:
    """Spoiled ballots per constituency, as ballots cast minus valid votes."""
    circ = build_constituencies(flat)
    if code is not None:
        circ = circ.filter(F.col("code_circ") == F.lit(code))
    return circ.select(
        "code_circ",
        "nom_circ",
        "nb_votants",
        "suf_exprimes",
        (F.col("nb_votants") - F.col("suf_exprimes")).alias("bulletins_nuls"),
    )


# ---------------------------------------------------------------------------
# Aggregations
# ---------------------------------------------------------------------------


def party_seat_count_in_region(flat: DataFrame, region: str | None = None, party: str | None = None) -> DataFrame:
    """Number of distinct constituencies a party (substring, coalitions included) won in a region."""
    j = results_with_constituency(flat)
    region, party = _region_party(j, region, party)
    cond = _contains_or_false("nom_region", region) & _contains_or_false("nom_parti", party) & is_oui()
    return j.filter(cond).agg(F.count_distinct("code_circ").alias("nb_circs"))


def party_votes_in_constituency(flat: DataFrame, code: int | None = None, party: str = "INDEPENDANT") -> DataFrame:
    """Votes per matching party label within one constituency."""
    code = default_code(flat) if code is None else code
    return (
        flat.filter((F.col("code_circ") == F.lit(code)) & _contains_or_false("parti", party))
        .groupBy("parti")
        .agg(F.sum("voix_obtenues").alias("voix"))
        .select(F.col("parti").alias("nom_parti"), "voix")
    )


def constituencies_won_by_party(flat: DataFrame, party: str | None = None) -> DataFrame:
    """Constituencies a party won, grouped by name and region, with the winners' votes."""
    j = results_with_constituency(flat)
    party = default_winning_party(flat) if party is None else party
    return (
        j.filter(is_oui() & _contains_or_false("nom_parti", party))
        .groupBy("nom_circ", "nom_region")
        .agg(F.sum("voix_obtenues").alias("voix"))
        .orderBy(F.asc_nulls_last("nom_region"), F.asc_nulls_last("nom_circ"))
    )


def _most_seats_by(joined: DataFrame, key: str, out: str = "parti_most_seats") -> DataFrame:
    """Per ``key``: the party with the most winner rows, ties to the smallest label."""
    seats = joined.filter(is_oui() & F.col("nom_parti").isNotNull()).groupBy(key, "nom_parti").count()
    return seats.groupBy(key).agg(F.min(F.struct((-F.col("count")).alias("n"), F.col("nom_parti").alias("p"))).alias("best")).select(
        key, F.col("best.p").alias(out)
    )


def _join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a key where NULL is a group of its own."""
    r = right.withColumnRenamed(key, "__k")
    return left.join(r, left[key].eqNullSafe(r["__k"]), "left").drop("__k")


def region_summary(flat: DataFrame) -> DataFrame:
    """Per region: constituencies, candidates, winners, the alphabetically last winning party
    (the historical ``parti_dominant`` figure) and the party with the most seats."""
    j = results_with_constituency(flat)
    base = j.groupBy("nom_region").agg(
        F.count_distinct("code_circ").alias("nb_circs"),
        F.count("nom_candidat").alias("nb_candidats"),
        F.count_if(is_oui()).alias("nb_elus"),
        F.max(F.when(is_oui(), F.col("nom_parti"))).alias("parti_dominant"),
    )
    return _join_on_key(base, _most_seats_by(j, "nom_region"), "nom_region").orderBy(F.asc_nulls_last("nom_region"))


def seats_by_party_in_region(flat: DataFrame, region: str | None = None) -> DataFrame:
    """Seats and winners' votes per party in a region, most seats first."""
    j = results_with_constituency(flat)
    region = default_region(j) if region is None else region
    return (
        j.filter(is_oui() & _contains_or_false("nom_region", region))
        .groupBy("nom_parti")
        .agg(F.count(F.lit(1)).alias("nb_sieges"), F.sum("voix_obtenues").alias("total_voix"))
        .orderBy(F.desc("nb_sieges"), F.asc_nulls_last("nom_parti"))
    )


def party_seats(flat: DataFrame, party: str | None = None, exact: bool = False) -> DataFrame:
    """National seats of a party: per label containing the term, or one exact-label total with votes."""
    party = default_winning_party(flat) if party is None else party
    if exact:
        winners = flat.filter((F.col("parti") == F.lit(party)) & is_oui())
        return winners.agg(
            F.lit(party).cast("string").alias("nom_parti"),
            F.count(F.lit(1)).alias("nb_sieges"),
            F.sum("voix_obtenues").alias("total_voix"),
        )
    return (
        flat.filter(_contains_or_false("parti", party))
        .groupBy("parti")
        .agg(F.count_if(is_oui()).alias("nb_sieges"))
        .select(F.col("parti").alias("nom_parti"), "nb_sieges", F.lit(None).cast("bigint").alias("total_voix"))
        .orderBy(F.desc("nb_sieges"), F.asc("nom_parti"))
    )


def seats_of_other_parties(flat: DataFrame, party: str | None = None, limit: int | None = 10) -> DataFrame:
    """Seat counts of every party except one, most seats first."""
    party = default_winning_party(flat) if party is None else party
    cond = is_oui() & F.col("parti").isNotNull()
    if party is not None:
        cond = cond & (F.col("parti") != F.lit(party))
    out = (
        flat.filter(cond)
        .groupBy("parti")
        .agg(F.count(F.lit(1)).alias("sieges_remportes"))
        .orderBy(F.desc("sieges_remportes"), F.asc("parti"))
    )
    if limit is not None:
        out = out.limit(limit)
    return out.select(F.col("parti").alias("nom_parti"), "sieges_remportes")


def party_votes_in_region(flat: DataFrame, region: str | None = None, party: str = "INDEPENDANT") -> DataFrame:
    """Total votes and candidate count of an exact party label in a region, losers included."""
    j = results_with_constituency(flat)
    region = default_region(j) if region is None else region
    return (
        j.filter((F.col("nom_parti") == F.lit(party)) & _contains_or_false("nom_region", region))
        .groupBy("nom_parti")
        .agg(F.sum("voix_obtenues").alias("total_voix"), F.count("nom_candidat").alias("nb_candidats"))
    )


def party_scorecard(flat: DataFrame, region: str | None = None, party: str | None = None) -> DataFrame:
    """A party's seats, total votes and mean vote share in a region, for an exact label."""
    j = results_with_constituency(flat)
    region, party = _region_party(j, region, party)
    cond = _contains_or_false("nom_region", region) & (
        (F.col("nom_parti") == F.lit(party)) if party is not None else F.lit(False)
    )
    return (
        j.filter(cond)
        .groupBy("nom_parti")
        .agg(
            F.count_if(is_oui()).alias("circs_gagnees"),
            F.sum("voix_obtenues").alias("total_voix"),
            round_half_away(F.avg("pourcentage"), 2).alias("pct_moyen"),
        )
    )


def _ratio_if_registered() -> Column:
    return F.when(F.col("nb_inscrits") > 0, F.lit(100.0) * F.col("nb_votants") / F.col("nb_inscrits"))


def region_turnout(flat: DataFrame, region: str | None = None) -> DataFrame:
    """Mean constituency turnout (a mean of ratios), totals, and the registered-weighted turnout."""
    circ = build_constituencies(flat)
    region = _top_value(circ, "nom_region") if region is None else region
    return (
        circ.filter(_contains_or_false("nom_region", region))
        .agg(
            round_half_away(F.avg(_ratio_if_registered()), 2).alias("taux_moyen"),
            F.sum("nb_inscrits").alias("total_inscrits"),
            F.sum("nb_votants").alias("total_votants"),
        )
        .withColumn("taux_pondere", turnout("total_votants", "total_inscrits"))
    )


def candidates_over_threshold(flat: DataFrame, party: str = "INDEPENDANT", votes: int = 1000) -> DataFrame:
    """Count and total votes of a party's candidates strictly above a vote threshold."""
    return flat.filter((F.col("parti") == F.lit(party)) & (F.col("voix_obtenues") > F.lit(votes))).agg(
        F.count(F.lit(1)).alias("nb_candidats"), F.sum("voix_obtenues").alias("total_voix")
    )


def unopposed_constituencies(flat: DataFrame) -> DataFrame:
    """Name-and-region groups with exactly one candidate row, and who it is."""
    return (
        results_with_constituency(flat)
        .groupBy("nom_circ", "nom_region")
        .agg(
            F.count("nom_candidat").alias("nb_candidats"),
            F.max("nom_candidat").alias("candidat_unique"),
            F.max("nom_parti").alias("parti"),
        )
        .filter(F.col("nb_candidats") == 1)
        .orderBy(F.asc_nulls_last("nom_region"), F.asc_nulls_last("nom_circ"))
    )


# ---------------------------------------------------------------------------
# Sorts, top-k, ranking windows and reports
# ---------------------------------------------------------------------------


def top_candidates_in_place(flat: DataFrame, term: str | None = None, limit: int | None = 3) -> DataFrame:
    """Top candidates of the constituencies matching a place, votes summed per candidate, party and name."""
    term = _place_term(flat, term)
    cond = place_predicate("nom_circ", term) if term is not None else F.lit(False)
    out = (
        results_with_constituency(flat)
        .filter(cond)
        .groupBy("nom_candidat", "nom_parti", "nom_circ")
        .agg(F.sum("voix_obtenues").alias("voix"))
        .orderBy(F.desc("voix"), F.asc_nulls_last("nom_candidat"), F.asc_nulls_last("nom_parti"), F.asc_nulls_last("nom_circ"))
    )
    return out.limit(limit) if limit is not None else out


def top_candidates_in_area(flat: DataFrame, term: str | None = None, limit: int | None = 3) -> DataFrame:
    """Top candidates of an area matched by constituency name or region, summed across constituencies."""
    term = _place_term(flat, term)
    cond = (place_predicate("nom_circ", term) | _contains_or_false("nom_region", term)) if term is not None else F.lit(False)
    out = (
        results_with_constituency(flat)
        .filter(cond)
        .groupBy("nom_candidat", "nom_parti")
        .agg(F.sum("voix_obtenues").alias("voix"))
        .orderBy(F.desc("voix"), F.asc_nulls_last("nom_candidat"), F.asc_nulls_last("nom_parti"))
    )
    return out.limit(limit) if limit is not None else out


def podium(flat: DataFrame, code: int | None = None, limit: int = 3) -> DataFrame:
    """The highest candidate rows of a constituency; rang 2 is the runner-up."""
    code = default_code(flat) if code is None else code
    w = Window.partitionBy("code_circ").orderBy(F.desc("voix_obtenues"), F.asc("nom_candidat"))
    return (
        flat.filter(F.col("code_circ") == F.lit(code))
        .withColumn("rang", F.row_number().over(w))
        .filter(F.col("rang") <= limit)
        .select("rang", "nom_candidat", F.col("parti").alias("nom_parti"), "voix_obtenues", "pourcentage")
        .orderBy("rang")
    )


def rank_constituencies(
    flat: DataFrame,
    metric: str = "nb_inscrits",
    ascending: bool = True,
    limit: int | None = 1,
    region: str | None = None,
) -> DataFrame:
    """Constituencies with the fewest or most registered voters or polling stations."""
    if metric not in ("nb_inscrits", "nb_bv"):
        raise ValueError("metric must be 'nb_inscrits' or 'nb_bv'")
    circ = build_constituencies(flat).filter(F.col(metric).isNotNull())
    if region is not None:
        circ = circ.filter(_contains_or_false("nom_region", region))
    order = F.asc(metric) if ascending else F.desc(metric)
    out = circ.orderBy(order, F.asc("code_circ")).select("code_circ", "nom_circ", "nom_region", F.col(metric).alias("value"))
    return out.limit(limit) if limit is not None else out


def top_parties_by_votes(flat: DataFrame, limit: int | None = 5) -> DataFrame:
    """The parties with the most votes nationally."""
    out = (
        flat.groupBy("parti")
        .agg(F.sum("voix_obtenues").alias("total_voix"))
        .orderBy(F.desc("total_voix"), F.asc_nulls_last("parti"))
        .select(F.col("parti").alias("nom_parti"), "total_voix")
    )
    return out.limit(limit) if limit is not None else out


def top_regions_by_turnout(flat: DataFrame, limit: int | None = 5) -> DataFrame:
    """Regions by mean constituency turnout (a mean of ratios), highest first."""
    out = (
        build_constituencies(flat)
        .groupBy("nom_region")
        .agg(F.avg(_ratio_if_registered()).alias("raw"))
        .orderBy(F.desc_nulls_last("raw"), F.asc_nulls_last("nom_region"))
    )
    if limit is not None:
        out = out.limit(limit)
    return out.select("nom_region", round_half_away("raw", 2).alias("taux_moyen"))


def top_regions_by_candidates(flat: DataFrame, limit: int | None = 3) -> DataFrame:
    """Regions by number of candidate rows."""
    out = (
        results_with_constituency(flat)
        .groupBy("nom_region")
        .agg(F.count("nom_candidat").alias("nb_candidats"))
        .orderBy(F.desc("nb_candidats"), F.asc_nulls_last("nom_region"))
    )
    return out.limit(limit) if limit is not None else out


def narrowest_vote_spread(flat: DataFrame, limit: int | None = 5) -> DataFrame:
    """Name-and-region groups with the smallest gap between highest and lowest votes."""
    out = (
        results_with_constituency(flat)
        .groupBy("nom_circ", "nom_region")
        .agg(
            (F.max("voix_obtenues") - F.min("voix_obtenues")).alias("ecart"),
            F.count("nom_candidat").alias("nb_candidats"),
        )
        .filter(F.col("nb_candidats") >= 2)
        .orderBy(F.asc("ecart"), F.asc_nulls_last("nom_region"), F.asc_nulls_last("nom_circ"))
    )
    return out.limit(limit) if limit is not None else out


def top_two_per_code(flat: DataFrame) -> DataFrame:
    """The first and second rows of each code by votes (then name).

    ``row_number() <= 2`` plans as a window group limit that is applied before
    the shuffle as well as after it, so a code holding a large share of the
    rows still sends at most two rows per task.
    """
    w = Window.partitionBy("code_circ").orderBy(F.desc("voix_obtenues"), F.asc("nom_candidat"))
    return flat.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2)


def closest_races(flat: DataFrame, limit: int | None = 3) -> DataFrame:
    """Races with the smallest first-to-second gap; unopposed races are left out."""
    top2 = top_two_per_code(flat.select("code_circ", "voix_obtenues", "nom_candidat"))
    circ = build_constituencies(flat).select("code_circ", "nom_circ", "nom_region")
    out = (
        top2.join(circ, "code_circ")
        .groupBy("nom_circ", "nom_region")
        .agg(
            F.max(F.when(F.col("rn") == 1, F.col("voix_obtenues"))).alias("voix_1er"),
            F.max(F.when(F.col("rn") == 2, F.col("voix_obtenues"))).alias("voix_2e"),
        )
        .filter(F.col("voix_2e").isNotNull())
        .withColumn("ecart_voix", F.col("voix_1er") - F.col("voix_2e"))
        .orderBy(F.asc("ecart_voix"), F.asc_nulls_last("nom_region"), F.asc_nulls_last("nom_circ"))
    )
    return out.limit(limit) if limit is not None else out


def _region_mean_turnout(circ: DataFrame) -> DataFrame:
    return circ.groupBy("nom_region").agg(F.avg(_ratio_if_registered()).alias("taux_moyen"))


def winners_in_top_turnout_region(flat: DataFrame) -> DataFrame:
    """Winners of the region with the highest unrounded mean turnout.

    The top region is a one-row relation (a sort with limit 1), so it is
    broadcast to the semi-join with a proven size of one row.
    """
    top = (
        _region_mean_turnout(build_constituencies(flat))
        .filter(F.col("nom_region").isNotNull() & F.col("taux_moyen").isNotNull())
        .orderBy(F.desc("taux_moyen"), F.asc("nom_region"))
        .limit(1)
        .select("nom_region")
    )
    return (
        results_with_constituency(flat)
        .filter(is_oui())
        .join(F.broadcast(top), "nom_region", "left_semi")
        .orderBy(F.desc("voix_obtenues"), F.asc("code_circ"), F.asc("nom_candidat"))
        .select("nom_candidat", "nom_parti", "nom_circ", "nom_region", "voix_obtenues", "pourcentage", "est_elu")
    )


def region_report(flat: DataFrame) -> DataFrame:
    """Candidates numbered within each constituency (winners first), with region totals and top winner."""
    j = results_with_constituency(flat)
    # Numbering runs over range partitions of (code, order), so a constituency
    # with very many rows is spread over several tasks.
    order = [
        F.desc(is_oui()),
        F.desc("voix_obtenues"),
        F.asc("nom_candidat"),
        F.asc_nulls_last("nom_parti"),
        # Final tie-breakers so rows differing only in these get a stable order.
        F.asc_nulls_last("pourcentage"),
        F.asc_nulls_last("page_source"),
    ]
    numbered = rank_within(j, ["code_circ"], order, "numero").withColumn("numero", F.col("numero").cast("int"))
    region_stats = j.groupBy("nom_region").agg(
        F.count_distinct("code_circ").alias("region_circs"),
        F.count(F.lit(1)).alias("region_candidats"),
        F.min(
            F.when(
                is_oui(),
                F.struct((-F.col("voix_obtenues")).alias("v"), F.col("code_circ").alias("c"), F.col("nom_candidat").alias("n")),
            )
        ).alias("best"),
    ).select("nom_region", "region_circs", "region_candidats", F.col("best.n").alias("top_winner"))
    return _join_on_key(numbered, region_stats, "nom_region").select(
        "nom_region",
        "code_circ",
        "nom_circ",
        "numero",
        "nom_candidat",
        "nom_parti",
        "voix_obtenues",
        "pourcentage",
        "est_elu",
        "region_circs",
        "region_candidats",
        "top_winner",
    )


def _fmt_number(c: Column) -> Column:
    """Integers as plain digits with a space every three digits (French style)."""
    return F.regexp_replace(F.format_number(c.cast("bigint"), 0), ",", " ")


# Winners that the sentence about a place name lists; it counts the others.
LISTED_WINNERS = 20


def result_sentences(flat: DataFrame) -> DataFrame:
    """One French answer sentence per candidate row, and one per place name with several winners.

    Row sentences state votes, share, constituency, region, status and
    turnout. Place sentences list a shared constituency name's winners with
    most votes, up to ``LISTED_WINNERS``, and say how many more there are.
    """
    j = results_with_constituency(flat)
    status = F.when(is_oui(), F.lit("élu(e)")).otherwise(F.lit("non élu(e)"))
    party = F.coalesce(F.col("nom_parti"), F.lit("sans étiquette"))
    row_text = F.concat_ws(
        "",
        F.coalesce(F.col("nom_candidat"), F.lit("")),
        F.lit(" ("),
        party,
        F.lit(") a obtenu "),
        _fmt_number(F.col("voix_obtenues")),
        F.lit(" voix"),
        F.when(F.col("pourcentage").isNotNull(), F.concat(F.lit(" ("), F.regexp_replace(F.format_number("pourcentage", 2), "\\.", ","), F.lit(" %)"))).otherwise(F.lit("")),
        F.lit(" dans la circonscription "),
        F.coalesce(F.col("nom_circ"), F.lit("inconnue")),
        F.when(F.col("nom_region").isNotNull(), F.concat(F.lit(" (région "), F.col("nom_region"), F.lit(")"))).otherwise(F.lit("")),
        F.lit(" et est "),
        status,
        F.when(
            F.col("taux_participation").isNotNull(),
            F.concat(F.lit(" ; participation : "), F.regexp_replace(F.format_number("taux_participation", 2), "\\.", ","), F.lit(" %")),
        ).otherwise(F.lit("")),
        F.lit("."),
    )
    rows = j.select(
        F.lit("row").alias("kind"),
        "code_circ",
        "nom_circ",
        "nom_region",
        row_text.alias("sentence"),
    )
    winners = j.filter(is_oui() & F.col("nom_circ").isNotNull())
    shared = (
        winners.groupBy("nom_circ")
        .agg(
            F.count_distinct("code_circ").alias("n_codes"),
            F.greatest(F.count(F.lit(1)) - LISTED_WINNERS, F.lit(0)).alias("n_more"),
            F.when(F.count_distinct("nom_region") == 1, F.max("nom_region")).alias("nom_region"),
        )
        .filter(F.col("n_codes") > 1)
    )
    winner = F.struct((-F.col("voix_obtenues")).alias("v"), F.col("nom_candidat").alias("n"), party.alias("p"), F.col("voix_obtenues").alias("x"), F.coalesce("nom_region", F.lit("région inconnue")).alias("r"))
    first = winners.select("nom_circ", winner.alias("w")).withColumn("_n", F.row_number().over(Window.partitionBy("nom_circ").orderBy("w")))
    first = first.filter(F.col("_n") <= LISTED_WINNERS).groupBy("nom_circ").agg(F.sort_array(F.collect_list("w")).alias("ws"))
    multi = shared.join(first, "nom_circ")
    more = F.when(F.col("n_more") > 0, F.concat(F.lit(" et "), F.col("n_more").cast("string"), F.lit(" autre(s)"))).otherwise(F.lit(""))
    listing = F.array_join(
        F.transform("ws", lambda s: F.concat(s["n"], F.lit(" ("), s["p"], F.lit(", "), s["r"], F.lit(", "), _fmt_number(s["x"]), F.lit(" voix)"))),
        ", ",
    )
    places = multi.select(
        F.lit("place").alias("kind"),
        F.lit(None).cast("bigint").alias("code_circ"),
        "nom_circ",
        "nom_region",
        F.concat(F.lit("À "), F.col("nom_circ"), F.lit(", "), F.col("n_codes").cast("string"), F.lit(" circonscriptions portent ce nom ; élus : "), listing, more, F.lit(".")).alias("sentence"),
    )
    return rows.unionByName(places)


# ---------------------------------------------------------------------------
# Whole-table scorecards (every party, region or race at once)
# ---------------------------------------------------------------------------


def party_national_scorecard(flat: DataFrame) -> DataFrame:
    """One row per party: candidates, seats, votes, mean share and regions won."""
    return results_with_constituency(flat).groupBy("nom_parti").agg(
        F.count(F.lit(1)).alias("nb_candidats"),
        F.count_if(is_oui()).alias("nb_sieges"),
        F.sum("voix_obtenues").alias("total_voix"),
        F.avg("pourcentage").alias("pct_moyen"),
        F.count_distinct(F.when(is_oui(), F.col("nom_region"))).alias("nb_regions_gagnees"),
    )


def region_scorecard(flat: DataFrame) -> DataFrame:
    """One row per region: constituencies, candidates, winners, mean and weighted turnout, top party."""
    circ = build_constituencies(flat)
    j = results_with_constituency(flat)
    per_circ = circ.groupBy("nom_region").agg(
        F.count(F.lit(1)).alias("nb_circs"),
        F.avg(_ratio_if_registered()).alias("taux_moyen"),
        ratio_pct(F.sum("nb_votants"), F.sum("nb_inscrits")).alias("taux_pondere"),
    )
    per_row = j.groupBy("nom_region").agg(
        F.count(F.lit(1)).alias("nb_candidats"), F.count_if(is_oui()).alias("nb_elus")
    )
    out = _join_on_key(per_circ, per_row, "nom_region")
    out = _join_on_key(out, _most_seats_by(j, "nom_region"), "nom_region")
    return out.select(
        "nom_region",
        "nb_circs",
        F.coalesce("nb_candidats", F.lit(0)).alias("nb_candidats"),
        F.coalesce("nb_elus", F.lit(0)).alias("nb_elus"),
        "taux_moyen",
        "taux_pondere",
        "parti_most_seats",
    )


def constituency_margins(flat: DataFrame) -> DataFrame:
    """One row per code: winner by flag, first and second by votes, margin, spread and turnout."""
    stats = flat.groupBy("code_circ").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.max("voix_obtenues") - F.min("voix_obtenues")).alias("spread"),
        F.min(F.when(is_oui(), F.col("nom_candidat"))).alias("elected"),
    )
    top2 = (
        top_two_per_code(flat.select("code_circ", "voix_obtenues", "nom_candidat"))
        .groupBy("code_circ")
        .agg(
            F.max(F.when(F.col("rn") == 1, F.col("nom_candidat"))).alias("first_name"),
            F.max(F.when(F.col("rn") == 1, F.col("voix_obtenues"))).alias("voix_1er"),
            F.max(F.when(F.col("rn") == 2, F.col("nom_candidat"))).alias("second_name"),
            F.max(F.when(F.col("rn") == 2, F.col("voix_obtenues"))).alias("voix_2e"),
        )
    )
    circ = build_constituencies(flat).select("code_circ", "taux_participation")
    return (
        stats.join(top2, "code_circ")
        .join(circ, "code_circ")
        .select(
            "code_circ",
            "n_rows",
            "first_name",
            "voix_1er",
            "second_name",
            "voix_2e",
            (F.col("voix_1er") - F.col("voix_2e")).alias("ecart"),
            "spread",
            "elected",
            "taux_participation",
        )
    )


def approx_region_counts(flat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct constituencies, candidates and parties per region (HyperLogLog++).

    Each estimate is a fixed-size sketch merged across tasks, so memory does
    not grow with the number of distinct values; ``rsd`` is the target
    relative standard deviation.
    """
    return flat.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("code_circ", rsd).alias("approx_circs"),
        F.approx_count_distinct("nom_candidat", rsd).alias("approx_candidats"),
        F.approx_count_distinct("parti", rsd).alias("approx_partis"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over a view ``results_flat``; defaults as above.
# ---------------------------------------------------------------------------

_J = f"j AS ({RESULTS_WITH_CONSTITUENCY_SQL})"
_C = f"c AS ({BUILD_CONSTITUENCIES_SQL})"
_TOP_REGION = "dr AS (SELECT nom_region AS region FROM j WHERE nom_region IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
_TOP_REGION_PARTY = (
    "dp AS (SELECT nom_parti AS party FROM j, dr WHERE j.nom_region = dr.region AND est_elu = 'OUI' "
    "AND nom_parti IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
)
_TOP_PARTY = (
    "tp AS (SELECT parti AS party FROM results_flat WHERE est_elu = 'OUI' AND parti IS NOT NULL "
    "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
)
_MIN_CODE = "mc AS (SELECT min(code_circ) AS code FROM results_flat)"
_PLACE = PLACE_RULE_SQL.format(name="j.nom_circ")

WINNERS_BY_PLACE_SQL = f"""
WITH {_J}, {PLACE_TERM_SQL}
SELECT nom_candidat, nom_parti, voix_obtenues, pourcentage, nom_circ
FROM j, pt2 WHERE coalesce({_PLACE}, false) AND est_elu = 'OUI'
ORDER BY voix_obtenues DESC, code_circ, nom_candidat LIMIT 10
"""

WINNER_BY_CODE_SQL = f"""
WITH {_MIN_CODE}
SELECT nom_candidat, parti AS nom_parti, CAST(sum(voix_obtenues) AS BIGINT) AS voix
FROM results_flat, mc WHERE code_circ = mc.code AND est_elu = 'OUI'
GROUP BY nom_candidat, parti ORDER BY voix DESC, nom_candidat NULLS LAST, parti NULLS LAST LIMIT 1
"""

PARTY_WINNERS_IN_REGION_SQL = f"""
WITH {_J}, {_TOP_REGION}, {_TOP_REGION_PARTY}
SELECT nom_candidat, nom_parti, nom_circ, voix_obtenues, pourcentage FROM j, dr, dp
WHERE contains(upper(nom_region), upper(dr.region)) AND contains(upper(nom_parti), upper(dp.party)) AND est_elu = 'OUI'
"""

REGION_WINNERS_WITH_TURNOUT_SQL = f"""
WITH {_J}, {_TOP_REGION}
SELECT nom_candidat, nom_parti, nom_circ, voix_obtenues, pourcentage, nb_inscrits, nb_votants,
       CASE WHEN nb_inscrits <> 0 THEN round(100.0 * nb_votants / nb_inscrits * 100) / 100 END AS taux
FROM j, dr WHERE contains(upper(nom_region), upper(dr.region)) AND est_elu = 'OUI'
"""

ALL_WINNERS_SQL = f"""
WITH {_J}
SELECT nom_candidat, nom_parti, voix_obtenues, nom_circ, nom_region FROM j WHERE est_elu = 'OUI'
"""

CANDIDATES_IN_REGION_SQL = f"""
WITH {_J}, {_TOP_REGION}
SELECT nom_candidat, nom_parti, nom_circ, voix_obtenues, pourcentage, est_elu
FROM j, dr WHERE contains(upper(nom_region), upper(dr.region))
"""

CANDIDATE_RESULT_SQL = """
WITH w AS (
  SELECT regexp_extract(nom_candidat, '^\\s*(\\S+)', 1) AS word FROM results_flat
  ORDER BY voix_obtenues DESC, nom_candidat LIMIT 1
)
SELECT code_circ, nom_candidat, parti AS nom_parti, voix_obtenues, pourcentage, est_elu
FROM results_flat, w WHERE contains(upper(nom_candidat), upper(w.word))
"""

CONSTITUENCY_TURNOUT_SQL = f"""
WITH {_C}, {_MIN_CODE}
SELECT nom_circ, nb_inscrits, nb_votants, taux_participation AS taux FROM c, mc WHERE c.code_circ = mc.code
"""

POLLING_STATIONS_SQL = f"""
WITH {_C}, {PLACE_TERM_SQL}
SELECT code_circ, nom_circ, nb_bv FROM c, pt2 WHERE contains(lower(nom_circ), lower(pt2.term))
"""

SPOILED_BALLOTS_SQL = f"""
WITH {_C}
SELECT code_circ, nom_circ, nb_votants, suf_exprimes, nb_votants - suf_exprimes AS bulletins_nuls FROM c
"""

PARTY_SEAT_COUNT_IN_REGION_SQL = f"""
WITH {_J}, {_TOP_REGION}, {_TOP_REGION_PARTY}
SELECT count(DISTINCT code_circ) AS nb_circs FROM j, dr, dp
WHERE est_elu = 'OUI' AND contains(upper(nom_region), upper(dr.region)) AND contains(upper(nom_parti), upper(dp.party))
"""

PARTY_VOTES_IN_CONSTITUENCY_SQL = f"""
WITH {_MIN_CODE}
SELECT parti AS nom_parti, CAST(sum(voix_obtenues) AS BIGINT) AS voix FROM results_flat, mc
WHERE code_circ = mc.code AND contains(upper(parti), 'INDEPENDANT') GROUP BY parti
"""

CONSTITUENCIES_WON_BY_PARTY_SQL = f"""
WITH {_J}, {_TOP_PARTY}
SELECT nom_circ, nom_region, CAST(sum(voix_obtenues) AS BIGINT) AS voix FROM j, tp
WHERE est_elu = 'OUI' AND contains(upper(nom_parti), upper(tp.party)) GROUP BY nom_circ, nom_region
"""

REGION_SUMMARY_SQL = f"""
WITH {_J},
s AS (SELECT nom_region, nom_parti, count(*) AS n FROM j WHERE est_elu = 'OUI' AND nom_parti IS NOT NULL GROUP BY 1, 2),
b AS (SELECT nom_region, arg_min(nom_parti, (-n, nom_parti)) AS parti_most_seats FROM s GROUP BY 1)
SELECT a.nom_region, a.nb_circs, a.nb_candidats, a.nb_elus, a.parti_dominant, b.parti_most_seats FROM (
  SELECT nom_region, count(DISTINCT code_circ) AS nb_circs, count(nom_candidat) AS nb_candidats,
         count(*) FILTER (WHERE est_elu = 'OUI') AS nb_elus,
         max(CASE WHEN est_elu = 'OUI' THEN nom_parti END) AS parti_dominant
  FROM j GROUP BY nom_region
) a LEFT JOIN b ON a.nom_region IS NOT DISTINCT FROM b.nom_region
"""

SEATS_BY_PARTY_IN_REGION_SQL = f"""
WITH {_J}, {_TOP_REGION}
SELECT nom_parti, count(*) AS nb_sieges, CAST(sum(voix_obtenues) AS BIGINT) AS total_voix
FROM j, dr WHERE est_elu = 'OUI' AND contains(upper(nom_region), upper(dr.region)) GROUP BY nom_parti
"""

PARTY_SEATS_SQL = f"""
WITH {_TOP_PARTY}
SELECT parti AS nom_parti, count(*) FILTER (WHERE est_elu = 'OUI') AS nb_sieges, CAST(NULL AS BIGINT) AS total_voix
FROM results_flat, tp WHERE contains(upper(parti), upper(tp.party)) GROUP BY parti
"""

SEATS_OF_OTHER_PARTIES_SQL = f"""
WITH {_TOP_PARTY}
SELECT parti AS nom_parti, count(*) AS sieges_remportes FROM results_flat, tp
WHERE est_elu = 'OUI' AND parti IS NOT NULL AND parti <> tp.party
GROUP BY parti ORDER BY sieges_remportes DESC, nom_parti LIMIT 10
"""

PARTY_VOTES_IN_REGION_SQL = f"""
WITH {_J}, {_TOP_REGION}
SELECT nom_parti, CAST(sum(voix_obtenues) AS BIGINT) AS total_voix, count(nom_candidat) AS nb_candidats
FROM j, dr WHERE nom_parti = 'INDEPENDANT' AND contains(upper(nom_region), upper(dr.region)) GROUP BY nom_parti
"""

PARTY_SCORECARD_SQL = f"""
WITH {_J}, {_TOP_REGION}, {_TOP_REGION_PARTY}
SELECT nom_parti, count(*) FILTER (WHERE est_elu = 'OUI') AS circs_gagnees,
       CAST(sum(voix_obtenues) AS BIGINT) AS total_voix, round(avg(pourcentage) * 100) / 100 AS pct_moyen
FROM j, dr, dp WHERE nom_parti = dp.party AND contains(upper(nom_region), upper(dr.region)) GROUP BY nom_parti
"""

REGION_TURNOUT_SQL = f"""
WITH {_C},
d AS (SELECT nom_region AS region FROM c WHERE nom_region IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
s AS (
  SELECT avg(CASE WHEN nb_inscrits > 0 THEN 100.0 * nb_votants / nb_inscrits END) AS m,
         CAST(sum(nb_inscrits) AS BIGINT) AS total_inscrits, CAST(sum(nb_votants) AS BIGINT) AS total_votants
  FROM c, d WHERE contains(upper(nom_region), upper(d.region))
)
SELECT round(m * 100) / 100 AS taux_moyen, total_inscrits, total_votants,
       CASE WHEN total_inscrits <> 0 THEN round(100.0 * total_votants / total_inscrits * 100) / 100 END AS taux_pondere
FROM s
"""

CANDIDATES_OVER_THRESHOLD_SQL = """
SELECT count(*) AS nb_candidats, CAST(sum(voix_obtenues) AS BIGINT) AS total_voix
FROM results_flat WHERE parti = 'INDEPENDANT' AND voix_obtenues > 1000
"""

UNOPPOSED_CONSTITUENCIES_SQL = f"""
WITH {_J}
SELECT nom_circ, nom_region, count(nom_candidat) AS nb_candidats, max(nom_candidat) AS candidat_unique, max(nom_parti) AS parti
FROM j GROUP BY nom_circ, nom_region HAVING count(nom_candidat) = 1
"""

TOP_CANDIDATES_IN_PLACE_SQL = f"""
WITH {_J}, {PLACE_TERM_SQL}
SELECT nom_candidat, nom_parti, nom_circ, CAST(sum(voix_obtenues) AS BIGINT) AS voix
FROM j, pt2 WHERE coalesce({_PLACE}, false)
GROUP BY nom_candidat, nom_parti, nom_circ
ORDER BY voix DESC, nom_candidat NULLS LAST, nom_parti NULLS LAST, nom_circ NULLS LAST LIMIT 3
"""

TOP_CANDIDATES_IN_AREA_SQL = f"""
WITH {_J}, {PLACE_TERM_SQL}
SELECT nom_candidat, nom_parti, CAST(sum(voix_obtenues) AS BIGINT) AS voix
FROM j, pt2 WHERE coalesce({_PLACE}, false) OR coalesce(contains(upper(nom_region), upper(pt2.term)), false)
GROUP BY nom_candidat, nom_parti ORDER BY voix DESC, nom_candidat NULLS LAST, nom_parti NULLS LAST LIMIT 3
"""

PODIUM_SQL = f"""
WITH {_MIN_CODE}
SELECT CAST(row_number() OVER (ORDER BY voix_obtenues DESC, nom_candidat) AS INTEGER) AS rang,
       nom_candidat, parti AS nom_parti, voix_obtenues, pourcentage
FROM results_flat, mc WHERE code_circ = mc.code
ORDER BY voix_obtenues DESC, nom_candidat LIMIT 3
"""

RANK_CONSTITUENCIES_SQL = f"""
WITH {_C}
SELECT code_circ, nom_circ, nom_region, nb_inscrits AS value FROM c WHERE nb_inscrits IS NOT NULL
ORDER BY nb_inscrits, code_circ LIMIT 1
"""

TOP_PARTIES_BY_VOTES_SQL = """
SELECT parti AS nom_parti, CAST(sum(voix_obtenues) AS BIGINT) AS total_voix FROM results_flat
GROUP BY parti ORDER BY total_voix DESC, nom_parti NULLS LAST LIMIT 5
"""

TOP_REGIONS_BY_TURNOUT_SQL = f"""
WITH {_C},
r AS (SELECT nom_region, avg(CASE WHEN nb_inscrits > 0 THEN 100.0 * nb_votants / nb_inscrits END) AS m FROM c GROUP BY 1)
SELECT nom_region, round(m * 100) / 100 AS taux_moyen FROM r ORDER BY m DESC NULLS LAST, nom_region NULLS LAST LIMIT 5
"""

TOP_REGIONS_BY_CANDIDATES_SQL = f"""
WITH {_J}
SELECT nom_region, count(nom_candidat) AS nb_candidats FROM j GROUP BY 1
ORDER BY nb_candidats DESC, nom_region NULLS LAST LIMIT 3
"""

NARROWEST_VOTE_SPREAD_SQL = f"""
WITH {_J}
SELECT nom_circ, nom_region, max(voix_obtenues) - min(voix_obtenues) AS ecart, count(nom_candidat) AS nb_candidats
FROM j GROUP BY nom_circ, nom_region HAVING count(nom_candidat) >= 2
ORDER BY ecart, nom_region NULLS LAST, nom_circ NULLS LAST LIMIT 5
"""

CLOSEST_RACES_SQL = f"""
WITH {_C},
rk AS (SELECT code_circ, voix_obtenues, row_number() OVER (PARTITION BY code_circ ORDER BY voix_obtenues DESC) AS rn FROM results_flat),
g AS (
  SELECT c.nom_circ, c.nom_region, max(CASE WHEN rn = 1 THEN voix_obtenues END) AS voix_1er,
         max(CASE WHEN rn = 2 THEN voix_obtenues END) AS voix_2e
  FROM rk JOIN c USING (code_circ) WHERE rn <= 2 GROUP BY c.nom_circ, c.nom_region
)
SELECT nom_circ, nom_region, voix_1er, voix_2e, voix_1er - voix_2e AS ecart_voix FROM g WHERE voix_2e IS NOT NULL
ORDER BY ecart_voix, nom_region NULLS LAST, nom_circ NULLS LAST LIMIT 3
"""

WINNERS_IN_TOP_TURNOUT_REGION_SQL = f"""
WITH {_C}, {_J},
t AS (
  SELECT nom_region FROM c WHERE nom_region IS NOT NULL GROUP BY nom_region
  HAVING avg(CASE WHEN nb_inscrits > 0 THEN 100.0 * nb_votants / nb_inscrits END) IS NOT NULL
  ORDER BY avg(CASE WHEN nb_inscrits > 0 THEN 100.0 * nb_votants / nb_inscrits END) DESC, nom_region LIMIT 1
)
SELECT nom_candidat, nom_parti, nom_circ, j.nom_region, voix_obtenues, pourcentage, est_elu
FROM j JOIN t ON j.nom_region = t.nom_region WHERE est_elu = 'OUI'
"""

REGION_REPORT_SQL = f"""
WITH {_J},
n AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY code_circ ORDER BY (est_elu = 'OUI') IS TRUE DESC,
         voix_obtenues DESC, nom_candidat, nom_parti NULLS LAST, pourcentage NULLS LAST, page_source NULLS LAST) AS INTEGER) AS numero
  FROM j
),
r AS (
  SELECT nom_region, count(DISTINCT code_circ) AS region_circs, count(*) AS region_candidats,
         arg_min(nom_candidat, (-voix_obtenues, code_circ, nom_candidat)) FILTER (WHERE est_elu = 'OUI') AS top_winner
  FROM j GROUP BY nom_region
)
SELECT n.nom_region, code_circ, nom_circ, numero, nom_candidat, nom_parti, voix_obtenues, pourcentage, est_elu,
       region_circs, region_candidats, top_winner
FROM n LEFT JOIN r ON n.nom_region IS NOT DISTINCT FROM r.nom_region
"""

PARTY_NATIONAL_SCORECARD_SQL = f"""
WITH {_J}
SELECT nom_parti, count(*) AS nb_candidats, count(*) FILTER (WHERE est_elu = 'OUI') AS nb_sieges,
       CAST(sum(voix_obtenues) AS BIGINT) AS total_voix, avg(pourcentage) AS pct_moyen,
       count(DISTINCT CASE WHEN est_elu = 'OUI' THEN nom_region END) AS nb_regions_gagnees
FROM j GROUP BY nom_parti
"""

REGION_SCORECARD_SQL = f"""
WITH {_C}, {_J},
a AS (
  SELECT nom_region, count(*) AS nb_circs,
         avg(CASE WHEN nb_inscrits > 0 THEN 100.0 * nb_votants / nb_inscrits END) AS taux_moyen,
         CASE WHEN sum(nb_inscrits) <> 0 THEN 100.0 * sum(nb_votants) / sum(nb_inscrits) END AS taux_pondere
  FROM c GROUP BY 1
),
b AS (SELECT nom_region, count(*) AS nb_candidats, count(*) FILTER (WHERE est_elu = 'OUI') AS nb_elus FROM j GROUP BY 1),
s AS (SELECT nom_region, nom_parti, count(*) AS n FROM j WHERE est_elu = 'OUI' AND nom_parti IS NOT NULL GROUP BY 1, 2),
p AS (SELECT nom_region, arg_min(nom_parti, (-n, nom_parti)) AS parti_most_seats FROM s GROUP BY 1)
SELECT a.nom_region, a.nb_circs, coalesce(b.nb_candidats, 0) AS nb_candidats, coalesce(b.nb_elus, 0) AS nb_elus,
       a.taux_moyen, a.taux_pondere, p.parti_most_seats
FROM a LEFT JOIN b ON a.nom_region IS NOT DISTINCT FROM b.nom_region
LEFT JOIN p ON a.nom_region IS NOT DISTINCT FROM p.nom_region
"""

CONSTITUENCY_MARGINS_SQL = f"""
WITH {_C},
o AS (SELECT code_circ, nom_candidat, voix_obtenues,
             row_number() OVER (PARTITION BY code_circ ORDER BY voix_obtenues DESC, nom_candidat) AS rn FROM results_flat),
s AS (SELECT code_circ, count(*) AS n_rows, max(voix_obtenues) - min(voix_obtenues) AS spread,
             min(CASE WHEN est_elu = 'OUI' THEN nom_candidat END) AS elected FROM results_flat GROUP BY 1),
t AS (SELECT code_circ, max(CASE WHEN rn = 1 THEN nom_candidat END) AS first_name, max(CASE WHEN rn = 1 THEN voix_obtenues END) AS voix_1er,
             max(CASE WHEN rn = 2 THEN nom_candidat END) AS second_name, max(CASE WHEN rn = 2 THEN voix_obtenues END) AS voix_2e
      FROM o WHERE rn <= 2 GROUP BY 1)
SELECT s.code_circ, n_rows, first_name, voix_1er, second_name, voix_2e, voix_1er - voix_2e AS ecart, spread, elected,
       c.taux_participation
FROM s JOIN t USING (code_circ) JOIN c USING (code_circ)
"""
