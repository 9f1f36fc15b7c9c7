"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from regiopanel.plans import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_join_broadcasts_and_does_not_shuffle_the_facts(spark):
    plan = _plan(jobs.join_education(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # the only shuffles feed the small education side (picking each year's response)
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "LocationDesc" not in line and "Data_Value" not in line


def test_survey_aggregates_combine_map_side(spark):
    plan = _plan(jobs.prevalence_by_state_year(spark, data_dir("sf0.001")))
    assert "partial_sum" in plan and "partial_count" in plan


def test_copy_profile_shuffles_digests_not_rows(spark):
    plan = _plan(jobs.survey_duplicate_rows(spark, data_dir("sf0.001")))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges
    for line in exchanges:
        assert "Data_Value_Footnote" not in line and "Indicator" not in line


def test_quantiles_merge_sketches(spark):
    plan = _plan(jobs.approx_value_quantiles(spark, data_dir("sf0.001")))
    assert "partial_percentile_approx" in plan
