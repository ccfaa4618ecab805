"""The deal fact kept by exact loads equals a full build after every load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crmstar.operators import facts
from crmstar.plans import jobs, refresh
from crmstar.plans.star import StarBuild

VALUES = [c for c in facts.FCT_OPPORTUNITY_COLUMNS if c not in ("loaded_at", "loaded_date")]
STEADY = [c for c in VALUES if c not in ("days_since_last_activity", "model_name", "environment")]


def _rows(df) -> dict:
    return {r["opportunity_id"]: r for r in df.collect()}


def test_every_load_equals_a_full_build(spark, sf0001, scratch):
    deals = StarBuild(spark, sf0001).staged("opportunity")
    state, stamps, before = f"{scratch}/maintained", {}, {}
    # The last load also has a deal that moved to another account and quarter, and one with another amount.
    moved = F.col("opportunity_id") == deals.agg(F.min("opportunity_id")).first()[0]
    other = deals.where("accountid is not null").agg(F.max("accountid")).first()[0]
    later = deals.withColumns({
        "accountid": F.when(moved, F.lit(other)).otherwise(F.col("accountid")), "fiscalquarter": F.when(moved, F.lit(4)).otherwise(F.col("fiscalquarter")),
        "lastmodifieddate": F.when(moved, F.expr("timestamp_ntz'2024-01-31 12:00:00'")).otherwise(F.col("lastmodifieddate"))})
    for as_of, extract in [(dt.datetime(2023, 7, 1), deals.where("lastmodifieddate <= '2023-07-01'")), (dt.datetime(2024, 1, 1), deals), (dt.datetime(2024, 2, 1), later)]:
        build = StarBuild(spark, sf0001, as_of=as_of, overrides={"opportunity": extract})
        found, full = _rows(jobs.maintain_fact_opportunity_run(build, state)), _rows(build.fct_opportunity)
        assert found.keys() == full.keys()
        for key, row in full.items():
            assert [found[key][c] for c in VALUES] == [row[c] for c in VALUES]
            if key not in before or any(row[c] != before[key][c] for c in STEADY):
                stamps[key] = as_of
            assert (found[key]["loaded_at"], found[key]["loaded_date"]) == (stamps[key], stamps[key].date())
        before = full
    assert len(set(stamps.values())) == 3
    again = _rows(jobs.maintain_fact_opportunity_run(build, state))
    assert again == found


def test_only_touched_groups_are_computed_again(spark):
    rows = spark.createDataFrame([(str(i), a, q) for i, (a, q) in enumerate([("A", 1), ("A", 2), ("B", 1), (None, 2), (None, None)])], "opportunity_id string, account_id string, fiscal_quarter long")
    touched = rows.where("opportunity_id in ('0', '3')")
    ids = lambda df: {r["opportunity_id"] for r in df.collect()}
    assert ids(refresh._sharing(rows, touched, ["account_id"])) == {"0", "1", "3", "4"}
    assert ids(refresh._sharing(rows, touched.where("opportunity_id = '0'"), ["account_id", "fiscal_quarter"])) == {"0"}


def test_deals_and_accounts_never_pass_whole_through_the_driver(spark, sf0001):
    build = StarBuild(spark, sf0001)
    changed = refresh.changed_facts(build.staged("opportunity"), build)

    def small(schema):
        return spark.range(1).select(*[(F.col("id") if f.name == "opportunity_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])

    previous = small(build.fct_opportunity.schema).withColumn("loaded_for", F.lit(build.as_of.date()))
    plans = [df._jdf.queryExecution().sparkPlan().toString() for df in (changed, refresh.maintain_fact_opportunity(previous, small(changed.schema), build))]
    for plan, key in zip(plans, ("accountid", "opportunity_id")):
        assert f"SortMergeJoin [{key}#" in plan and f"BroadcastHashJoin [{key}#" not in plan
