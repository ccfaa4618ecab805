"""Approximate statistics, the lead model, the check suite and whole builds."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from crmstar.operators import checks, reports
from crmstar.plans import jobs, quality
from crmstar.plans.build import model_source, write_star
from crmstar.plans.star import StarBuild

from builders import money, staged


def test_approx_quantiles_within_one_percent(spark, sf001):
    fct = StarBuild(spark, sf001).fct_case
    got = {r.priority: r for r in reports.approx_resolution_quantiles(fct).collect()}
    values = {}
    for r in fct.where(F.col("hours_to_resolve").isNotNull()).select("priority", "hours_to_resolve").collect():
        values.setdefault(r.priority, []).append(r.hours_to_resolve)
    assert set(got) == set(values)
    for p, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, math.ceil(0.01 * n))
        assert got[p].resolved_cases == n
        for q, v in ((0.5, got[p].p50_hours), (0.9, got[p].p90_hours)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= tol


def test_approx_distinct_companies(spark, sf001):
    lead = StarBuild(spark, sf001).staged("lead")
    got = {r.leadsource: (r.leads, r.distinct_companies)
           for r in reports.approx_distinct_companies(lead).collect()}
    exact = {r.leadsource: (r.leads, r.d) for r in lead.groupBy("leadsource").agg(
        F.count(F.lit(1)).alias("leads"), F.count_distinct("company").alias("d")).collect()}
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        assert got[k][0] == n
        if d < 100:
            assert got[k][1] == d
        else:
            assert abs(got[k][1] - d) <= 0.05 * d


def test_lead_model_beats_chance(spark, sf001):
    scores = jobs.lead_conversion_model(spark, sf001)
    labels = StarBuild(spark, sf001).fct_lead.select(
        "lead_id", F.col("is_converted").cast("double").alias("label"), "created_at")
    later = labels.where(F.col("created_at") >= F.lit(jobs.MODEL_CUTOFF).cast("timestamp_ntz"))
    joined = scores.join(later, "lead_id")
    assert joined.count() == scores.count() == later.count()
    assert joined.where((F.col("conversion_score") < 0) | (F.col("conversion_score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="conversion_score",
                                        labelCol="label").evaluate(joined)
    assert auc >= 0.62


def test_checks_find_planted_defects(spark):
    # Made-up deals: one duplicate id, a won deal without amount, a negative amount, an orphan.
    opp = staged(spark, "crm_opportunity", [
        {"id": "O1", "accountid": "A1", "amount": money(10), "iswon": True, "probability": 0.0},
        {"id": "O1", "accountid": "A1", "amount": money(10), "probability": 50.0},
        {"id": "O2", "accountid": "A404", "amount": None, "iswon": True, "probability": 101.0},
        {"id": "O3", "accountid": None, "amount": money(-5), "probability": None},
    ])
    account = staged(spark, "crm_account", [{"id": "A1", "name": "Acme"}])
    assert [tuple(r) for r in checks.check_unique(opp, "opportunity_id").collect()] == [("O1", 2)]
    assert checks.check_not_null(opp, "accountid").count() == 1
    assert {r.opportunity_id for r in checks.won_without_amount(opp).collect()} == {"O2"}
    assert {r.opportunity_id for r in checks.negative_amounts(opp).collect()} == {"O3"}
    assert [tuple(r) for r in checks.check_relationships(opp, "accountid", account, "account_id")
            .collect()] == [("A404", 1)]
    assert {r.failing_value for r in checks.check_positive(opp, "probability").collect()} == {0.0}
    assert {r.failing_value for r in checks.check_between(opp, "probability", 0, 100).collect()} == {101.0}
    assert checks.check_accepted_values(opp, "stagename", ["x"]).count() == 0


def test_null_profile(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a long, b string")
    got = {r.column_name: (r.total_rows, r.null_count, r.status)
           for r in checks.null_profile(df, ["a", "b"]).collect()}
    assert got == {"a": (3, 1, "warn"), "b": (3, 2, "warn")}


def test_report_and_stored_failures_agree(spark, sf001, scratch):
    b = StarBuild(spark, sf001)
    written = write_star(b, f"{scratch}/quality-build", publish=False)
    source = model_source(b, written.tables)
    report = quality.quality_report(spark, source, b.as_of).collect()
    assert len(report) == len(quality.ALL_CHECKS)
    assert sum(r.is_critical for r in report) == 10
    by_id = {(r.model, r.column_name, r.test_name): r for r in report}
    # Counts agree with the standalone checks.
    unique_keys = jobs.check_unique_keys(spark, sf001).collect()
    dup_history = sum(1 for r in unique_keys if r.table_name == "opportunity_history")
    assert by_id[("opportunity_history", "id", "unique")].failures == dup_history
    for r in report:
        assert r.status == ("pass" if r.failures == 0 else r.severity)
    stored = quality.stored_failures(source, b.as_of)
    counts = {(r.model, r.column_name, r.test_name): r["count"]
              for r in stored.groupBy("model", "column_name", "test_name").count().collect()}
    for key, r in by_id.items():
        c = [x for x in quality.ALL_CHECKS if (x.model, x.column_name, x.test) == key][0]
        if quality.is_model_check(c):
            assert counts.get(key, 0) == r.failures, key


def test_build_star_schema_writes_every_table(spark, sf0001):
    counts = {r.table_name: r.row_count for r in jobs.build_star_schema(spark, sf0001).collect()}
    assert len(counts) == 13
    b = StarBuild(spark, sf0001)
    for name in ("int_lead_enriched", "dim_account", "fct_opportunity", "dim_date"):
        assert counts[name] == b.table(name).count()
    table = spark.table("crm_dev.fct_opportunity")
    assert table.count() == counts["fct_opportunity"]
    comment = [f for f in table.schema.fields if f.name == "opportunity_outcome"][0].metadata
    assert comment.get("comment")


def test_publish_documented_tables(spark, sf0001):
    rows = jobs.publish_documented_tables(spark, sf0001).collect()
    assert len(rows) == 4 and all(r.documented_columns > 0 for r in rows)
    desc = spark.sql("DESCRIBE TABLE EXTENDED crm_docs.stg_account").collect()
    assert any(r.col_name == "Comment" and r.data_type for r in desc)


#: Checks outside the raw and staged tables that only warn; all others on models and lookups are errors.
WARNING_ONLY = {("opportunity_enriched", "pipeline_phase", "accepted_values"), ("dim_account", "account_type", "accepted_values"),
                ("fct_case", "priority", "accepted_values"), ("fct_case", "hours_to_resolve", "between")}
STAGED = {"stage_case_history", "stage_contact", "stage_opportunity", "stage_opportunity_history"}
RAW = {"crm_account", "campaign", "crm_case", "case_history", "crm_contact", "crm_lead", "crm_opportunity",
       "opportunity_history", "pricebook_entry", "product", "crm_user", "user_role"}


def test_severity_of_every_check(spark, sf0001):
    rows = jobs.data_quality_report(spark, sf0001).collect()
    for r in rows:
        generic = r.test_name in ("unique", "not_null", "relationships", "unique_combination", "positive")
        warns = (r.model in RAW | STAGED and generic) or (r.model, r.column_name, r.test_name) in WARNING_ONLY
        assert r.severity == ("warn" if warns else "error"), r
        assert r.status == (r.severity if r.failures else "pass")
    assert sum(r.model.endswith("_lookup") for r in rows) == 11
