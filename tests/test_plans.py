"""Plan shapes: filters reach the scan, columns are pruned, no Python on election paths,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from scrutin.operators import analytics as A
from scrutin.operators import quality as Q
from scrutin.operators.model import results_with_constituency
from scrutin.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    flat = read_table(spark, small_dir, "results_flat")
    plan = _plan(A.candidates_over_threshold(flat, "INDEPENDANT", 1000))
    assert "EqualTo(parti,INDEPENDANT)" in plan
    assert "GreaterThan(voix_obtenues,1000)" in plan
    assert "ReadSchema: struct<parti:string,voix_obtenues:bigint>" in plan


def test_election_queries_stay_in_the_jvm(spark, small_dir):
    flat = read_table(spark, small_dir, "results_flat")
    for df in [
        A.region_summary(flat),
        A.closest_races(flat),
        A.constituency_margins(flat),
        A.region_report(flat),
        Q.validation_verdict(flat),
        results_with_constituency(flat),
    ]:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_two_is_limited_before_the_shuffle(spark, small_dir):
    flat = read_table(spark, small_dir, "results_flat")
    text = A.closest_races(flat)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def _cell(v):
    if isinstance(v, float):
        v = round(v, 9)  # sums of doubles may differ in the last bits with the summation order
    return (v is None, v if v is not None else 0)


def _rows(df):
    return sorted(tuple(_cell(v) for v in r) for r in df.collect())


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=13))
def test_results_ignore_partitioning(spark, small_dir, n):
    flat = read_table(spark, small_dir, "results_flat")
    shuffled = flat.repartition(n)
    for fn in (A.region_summary, A.party_national_scorecard, A.constituency_margins, Q.validation_verdict):
        assert _rows(fn(flat)) == _rows(fn(shuffled))
