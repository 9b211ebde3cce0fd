"""Election question jobs: read ``results_flat`` from a folder and answer one question.

Each function takes ``(spark, folder)`` plus the question's optional
parameters and returns a lazy DataFrame; see :mod:`scrutin.operators.analytics`
for what each computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrutin.operators import analytics as A
from scrutin.operators import model as M
from scrutin.operators import places as P
from scrutin.sources.tables import read_table


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "results_flat")


def build_results(spark: SparkSession, folder: str) -> DataFrame:
    return M.build_results(_flat(spark, folder))


def build_constituencies(spark: SparkSession, folder: str) -> DataFrame:
    return M.build_constituencies(_flat(spark, folder))


def results_with_constituency(spark: SparkSession, folder: str) -> DataFrame:
    return M.results_with_constituency(_flat(spark, folder))


def match_place(spark: SparkSession, folder: str, term: str | None = None) -> DataFrame:
    return P.match_place(_flat(spark, folder), term)


def winners_by_place(spark: SparkSession, folder: str, term: str | None = None, limit: int | None = 10) -> DataFrame:
    return A.winners_by_place(_flat(spark, folder), term, limit)


def winner_by_code(spark: SparkSession, folder: str, code: int | None = None) -> DataFrame:
    return A.winner_by_code(_flat(spark, folder), code)


def party_winners_in_region(spark: SparkSession, folder: str, region: str | None = None, party: str | None = None) -> DataFrame:
    return A.party_winners_in_region(_flat(spark, folder), region, party)


def region_winners_with_turnout(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    return A.region_winners_with_turnout(_flat(spark, folder), region)


def all_winners(spark: SparkSession, folder: str) -> DataFrame:
    return A.all_winners(_flat(spark, folder))


def candidates_in_region(spark: SparkSession, folder: str, region: str | None = None, party: str | None = None) -> DataFrame:
    return A.candidates_in_region(_flat(spark, folder), region, party)


def candidate_result(spark: SparkSession, folder: str, name: str | None = None, code: int | None = None) -> DataFrame:
    return A.candidate_result(_flat(spark, folder), name, code)


def constituency_turnout(spark: SparkSession, folder: str, code: int | None = None) -> DataFrame:
    return A.constituency_turnout(_flat(spark, folder), code)


def polling_stations(spark: SparkSession, folder: str, term: str | None = None) -> DataFrame:
    return A.polling_stations(_flat(spark, folder), term)


def spoiled_ballots(spark: SparkSession, folder: str, code: int | None = None) -> DataFrame:
    return A.spoiled_ballots(_flat(spark, folder), code)


def party_seat_count_in_region(spark: SparkSession, folder: str, region: str | None = None, party: str | None = None) -> DataFrame:
    return A.party_seat_count_in_region(_flat(spark, folder), region, party)


def party_votes_in_constituency(spark: SparkSession, folder: str, code: int | None = None, party: str = "INDEPENDANT") -> DataFrame:
    return A.party_votes_in_constituency(_flat(spark, folder), code, party)


def constituencies_won_by_party(spark: SparkSession, folder: str, party: str | None = None) -> DataFrame:
    return A.constituencies_won_by_party(_flat(spark, folder), party)


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.region_summary(_flat(spark, folder))


def seats_by_party_in_region(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    return A.seats_by_party_in_region(_flat(spark, folder), region)


def party_seats(spark: SparkSession, folder: str, party: str | None = None, exact: bool = False) -> DataFrame:
    return A.party_seats(_flat(spark, folder), party, exact)


def seats_of_other_parties(spark: SparkSession, folder: str, party: str | None = None, limit: int | None = 10) -> DataFrame:
    return A.seats_of_other_parties(_flat(spark, folder), party, limit)


def party_votes_in_region(spark: SparkSession, folder: str, region: str | None = None, party: str = "INDEPENDANT") -> DataFrame:
    return A.party_votes_in_region(_flat(spark, folder), region, party)


def party_scorecard(spark: SparkSession, folder: str, region: str | None = None, party: str | None = None) -> DataFrame:
    return A.party_scorecard(_flat(spark, folder), region, party)


def region_turnout(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    return A.region_turnout(_flat(spark, folder), region)


def candidates_over_threshold(spark: SparkSession, folder: str, party: str = "INDEPENDANT", votes: int = 1000) -> DataFrame:
    return A.candidates_over_threshold(_flat(spark, folder), party, votes)


def unopposed_constituencies(spark: SparkSession, folder: str) -> DataFrame:
    return A.unopposed_constituencies(_flat(spark, folder))


def top_candidates_in_place(spark: SparkSession, folder: str, term: str | None = None, limit: int | None = 3) -> DataFrame:
    return A.top_candidates_in_place(_flat(spark, folder), term, limit)


def top_candidates_in_area(spark: SparkSession, folder: str, term: str | None = None, limit: int | None = 3) -> DataFrame:
    return A.top_candidates_in_area(_flat(spark, folder), term, limit)


def podium(spark: SparkSession, folder: str, code: int | None = None, limit: int = 3) -> DataFrame:
    return A.podium(_flat(spark, folder), code, limit)


def rank_constituencies(
    spark: SparkSession,
    folder: str,
    metric: str = "nb_inscrits",
    ascending: bool = True,
    limit: int | None = 1,
    region: str | None = None,
) -> DataFrame:
    return A.rank_constituencies(_flat(spark, folder), metric, ascending, limit, region)


def top_parties_by_votes(spark: SparkSession, folder: str, limit: int | None = 5) -> DataFrame:
    return A.top_parties_by_votes(_flat(spark, folder), limit)


def top_regions_by_turnout(spark: SparkSession, folder: str, limit: int | None = 5) -> DataFrame:
    return A.top_regions_by_turnout(_flat(spark, folder), limit)


def top_regions_by_candidates(spark: SparkSession, folder: str, limit: int | None = 3) -> DataFrame:
    return A.top_regions_by_candidates(_flat(spark, folder), limit)


def narrowest_vote_spread(spark: SparkSession, folder: str, limit: int | None = 5) -> DataFrame:
    return A.narrowest_vote_spread(_flat(spark, folder), limit)


def closest_races(spark: SparkSession, folder: str, limit: int | None = 3) -> DataFrame:
    return A.closest_races(_flat(spark, folder), limit)


def winners_in_top_turnout_region(spark: SparkSession, folder: str) -> DataFrame:
    return A.winners_in_top_turnout_region(_flat(spark, folder))


def region_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.region_report(_flat(spark, folder))


def result_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return A.result_sentences(_flat(spark, folder))


def party_national_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return A.party_national_scorecard(_flat(spark, folder))


def region_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return A.region_scorecard(_flat(spark, folder))


def constituency_margins(spark: SparkSession, folder: str) -> DataFrame:
    return A.constituency_margins(_flat(spark, folder))


def approx_region_counts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    return A.approx_region_counts(_flat(spark, folder), rsd)
