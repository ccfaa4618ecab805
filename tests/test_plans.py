"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from crmstar.plans import jobs, quality
from crmstar.plans.build import model_source
from crmstar.plans.star import StarBuild


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_windows_never_partition_by_a_bare_key(spark, sf001):
    for name in ("opportunity_enriched", "case_enriched", "lead_enriched"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        windows = re.findall(r"Window \[.*?\], \[(.*?)\]", plan)
        assert windows, name
        for spec in windows:
            # Every window partitions by helper key/slice columns (_wk*, _wsv, ...).
            assert all(part.strip().startswith("_w") for part in spec.split(",")), (name, spec)


def test_unused_window_families_are_pruned(spark, sf001):
    plan = _plan(jobs.open_deals_summary(spark, sf001))
    assert "Window" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.product_price_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(isactive), IsNotNull(isdeleted), EqualTo(isactive,true)" in plan
    plan = _plan(jobs.negative_amounts(spark, sf001))
    assert "LessThan(amount,0.00)" in plan
    assert "ReadSchema: struct<id:string,amount:decimal(18,2)>" in plan


def test_only_fixed_lookups_carry_broadcast_hints(spark, sf001):
    df = jobs.opportunity_enriched(spark, sf001)
    hinted = df._jdf.queryExecution().analyzed().toString().count("strategy=broadcast")
    assert hinted == 1


def test_all_checks_of_a_fact_read_its_whole_rows_once(spark, sf0001, scratch):
    b = StarBuild(spark, sf0001)
    b.fct_opportunity.write.parquet(f"{scratch}/checked_fact")
    source = model_source(b, {"fct_opportunity": spark.read.parquet(f"{scratch}/checked_fact")})
    checks = [c for c in quality.ALL_CHECKS if c.model == "fct_opportunity"]
    stored = quality.stored_failures(source, b.as_of, checks)
    assert len(re.findall(r"FileScan parquet \[[^\]]*more fields\]", _plan(stored))) == 1
    for check in checks:
        assert stored.where(f"check_id = '{check.check_id}'").count() == quality.failing_rows(check, source, b.as_of).count()


@pytest.mark.parametrize("name, joins", [
    ("approx_resolution_quantiles", 0), ("daily_case_backlog", 0), ("lead_funnel", 0),
    ("closed_case_without_date", 0), ("far_future_close", 0),
    ("fct_converted_without_opportunity", 0), ("check_between", 0), ("support_operations", 1),
    ("sales_performance", 1), ("campaign_attribution", 1), ("owner_scorecard", 1),
    ("rep_activity_trend", 1), ("open_deals_summary", 2), ("account_360", 3),
])
def test_reports_join_only_the_parents_they_show(spark, sf0001, name, joins):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bJoin \w+", plan)) == joins


@pytest.mark.parametrize("name", ["source_freshness", "stage_velocity"])
def test_durations_do_not_depend_on_the_session_zone(spark, sf0001, name):
    def rows():
        return sorted(map(repr, getattr(jobs, name)(spark, sf0001).collect()))

    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
