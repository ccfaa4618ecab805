"""Dimensions, facts and failing rows as readers find them in the catalog."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crmstar.plans import jobs
from crmstar.plans.star import StarBuild
from crmstar.sources.catalog import describe_column, publish_table


@pytest.mark.parametrize("name", [
    "dim_account", "dim_contact", "dim_user", "dim_campaign", "dim_product",
    "fct_opportunity", "fct_case", "fct_lead", "fct_opportunity_stage_history"])
def test_job_writes_its_table(spark, sf0001, name):
    returned = getattr(jobs, name)(spark, sf0001)
    table = spark.table(f"crm_dev.{name}")
    assert table.columns == returned.columns
    assert table.exceptAll(returned).isEmpty() and table.count() == returned.count() > 0


def test_fact_checks_run_on_the_written_rows(spark, sf0001):
    fact = jobs.fct_opportunity(spark, sf0001)
    report = spark.table("crm_dev.fct_opportunity_checks")
    missing = report.where("column_name = 'account_id' and test_name = 'not_null'").first()
    assert missing.failures == fact.where("account_id is null").count() > 0
    assert missing.status == "error"


def test_failed_write_leaves_the_old_table(spark, scratch):
    publish_table(spark.range(3), "kept", f"{scratch}/kept_1", "crm_test", database_location=f"{scratch}/crm_test.db")
    broken = spark.range(3).select(F.raise_error(F.lit("made up for the test")).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        publish_table(broken, "kept", f"{scratch}/kept_2", "crm_test")
    assert spark.table("crm_test.kept").count() == 3


def test_audit_view_shows_the_latest_run(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        stored = jobs.store_check_failures(spark, folder)
        view = spark.table("crm_audit.check_failures")
        assert view.count() == stored.count()
        assert view.select("failing_row").exceptAll(stored.select("failing_row")).isEmpty()


def test_every_published_column_is_described(spark, sf0001):
    b = StarBuild(spark, sf0001)
    tables = {name: b.table(name) for name in b.TABLES} | {e: b.staged(e) for e in ("account", "opportunity", "lead", "case")}
    assert {(name, c) for name, df in tables.items() for c in df.columns if not describe_column(c)} == set()
    assert describe_column("prior_year_month_end_date") == "Last day of the month, for the same date a year earlier."
    assert describe_column("billingcity") == describe_column("billing_city") == "City of the billing address."
    assert describe_column("no_such_column") is None


def test_a_table_is_moved_to_new_data_in_one_step(spark, scratch):
    for k, rows in enumerate((3, 5)):
        publish_table(spark.range(rows), "moved", f"{scratch}/moved_{k}", "crm_test", database_location=f"{scratch}/crm_test.db")
        assert spark.table("crm_test.moved").count() == rows
    publish_table(spark.range(2).selectExpr("id account_id", "1 more"), "moved", f"{scratch}/moved_2", "crm_test")
    assert spark.table("crm_test.moved").columns == ["account_id", "more"]
    assert spark.table("crm_test.moved").schema["account_id"].metadata["comment"] == "Account natural id."
