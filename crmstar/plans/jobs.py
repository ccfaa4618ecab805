"""One entry point per job: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding the raw extract (``<table>.parquet``
per table).  Each job reads what it needs through ``StarBuild`` and returns
a lazy DataFrame; writing, showing or counting it is up to the caller.
Dimensions and facts are written as tables and returned as stored.
Jobs that keep state (incremental loads, snapshots, streams, published
tables) write under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF_DEFAULT
from ..functions.columns import safe_divide
from ..operators import checks, deal_log, dimensions, drift, duplicates, enrich, hierarchy, history, learn, outlook, people, reports
from ..operators.staging import stage_and_publish
from ..session import run_dir, shared_dir
from ..sources.catalog import publish_latest, publish_table
from ..sources.schemas import CORE_TABLES
from ..sources.state import committed_versions, read_latest, write_next
from ..streaming import case_alerts, history_streams
from . import build, quality, refresh
from .build import model_source, narrow_model, write_star
from ..sources.raw import read_raw
from .star import StarBuild


# -- staging ------------------------------------------------------------------
def _stage_job(spark: SparkSession, base_dir: str, table: str, entity: str) -> DataFrame:
    return stage_and_publish(read_raw(spark, base_dir, table), entity)


def stage_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged accounts (``stg_account``)."""
    return _stage_job(spark, base_dir, "crm_account", "account")


def stage_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged campaigns (``stg_campaign``)."""
    return _stage_job(spark, base_dir, "campaign", "campaign")


def stage_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged support cases (``stg_case``)."""
    return _stage_job(spark, base_dir, "crm_case", "case")


def stage_case_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged case status log (``stg_case_history``); repeated rows stay."""
    return _stage_job(spark, base_dir, "case_history", "case_history")


def stage_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged contacts (``stg_contact``)."""
    return _stage_job(spark, base_dir, "crm_contact", "contact")


def stage_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged leads (``stg_lead``)."""
    return _stage_job(spark, base_dir, "crm_lead", "lead")


def stage_opportunity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged deals (``stg_opportunity``)."""
    return _stage_job(spark, base_dir, "crm_opportunity", "opportunity")


def stage_opportunity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged deal change log (``stg_opportunity_history``); repeated rows stay."""
    return _stage_job(spark, base_dir, "opportunity_history", "opportunity_history")


def stage_pricebook_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged list prices (``stg_pricebook_entry``)."""
    return _stage_job(spark, base_dir, "pricebook_entry", "pricebook_entry")


def stage_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged products (``stg_product``)."""
    return _stage_job(spark, base_dir, "product", "product")


def stage_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged users (``stg_user``)."""
    return _stage_job(spark, base_dir, "crm_user", "user")


def stage_user_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged user roles (``stg_user_role``)."""
    return _stage_job(spark, base_dir, "user_role", "user_role")


def stage_record_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged record types (``stg_record_type``), when the extract has them."""
    return _stage_job(spark, base_dir, "record_type", "record_type")


def stage_solution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged knowledge-base solutions (``stg_solution``), when the extract has them."""
    return _stage_job(spark, base_dir, "solution", "solution")


# -- lookups ------------------------------------------------------------------
def _lookup_coverage(lookup: DataFrame, key: str, raw: DataFrame, raw_col: str,
                     count_name: str) -> DataFrame:
    counts = raw.groupBy(F.col(raw_col).alias("_raw_value")).agg(
        F.count(F.lit(1)).alias(count_name))
    df = F.broadcast(lookup).join(counts, lookup[key] == counts._raw_value, "full_outer")
    cols = [F.coalesce(F.col(key), F.col("_raw_value")).alias(key)]
    cols += [c for c in lookup.columns if c != key]
    return df.select(*cols, F.coalesce(F.col(count_name), F.lit(0).cast("bigint")).alias(count_name))


def lead_status_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lead-status lookup (published as ``seed_lead_status_map``) with how many leads
    carry each status; raw statuses missing from the lookup appear with NULL labels."""
    b = StarBuild(spark, base_dir)
    b.lead_statuses.createOrReplaceTempView("seed_lead_status_map")
    return _lookup_coverage(b.lead_statuses, "lead_status", b.staged("lead"), "status", "leads")


def opportunity_stage_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deal-stage lookup (published as ``seed_opportunity_stage_map``) with how many
    deals are in each stage; raw stages missing from the lookup appear with NULL labels."""
    b = StarBuild(spark, base_dir)
    b.opportunity_stages.createOrReplaceTempView("seed_opportunity_stage_map")
    return _lookup_coverage(b.opportunity_stages, "stage_name", b.staged("opportunity"),
                            "stagename", "deals")


# -- models -------------------------------------------------------------------
def opportunity_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deal with account, owner, campaign and stage context, outcome, size band,
    durations and per-account and per-quarter window metrics."""
    return StarBuild(spark, base_dir).opportunity_enriched


def case_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every case with its status-history summary, parents, resolution time, SLA outcome
    and per-account case load."""
    return StarBuild(spark, base_dir).case_enriched


def lead_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lead with owner and status context, lifecycle, conversion time, flags and
    per-owner, per-company and per-segment windows."""
    return StarBuild(spark, base_dir).lead_enriched


def _written_table(build: StarBuild, name: str) -> DataFrame:
    """Write a dimension or fact as table ``crm_dev.<name>`` and return it as stored.

    The checks declared on a fact then run on the stored rows; their report is
    table ``crm_dev.<name>_checks``.
    """
    spark, root = build.spark, run_dir(build.spark, name)

    def publish(df: DataFrame, table: str) -> DataFrame:
        return spark.table(publish_table(df, table, f"{root}/{table}", "crm_dev",
                                         database_location=f"{root}/crm_dev.db"))

    stored = publish(build.table(name), name)
    declared = [c for c in quality.ALL_CHECKS if c.model == name]
    if name.startswith("fct_") and declared:
        source = model_source(build, {name: stored, "dim_account": build.accounts,
                                      "dim_user": build.users})
        publish(quality.quality_report(spark, source, build.as_of, declared), f"{name}_checks")
    return stored


def dim_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account dimension: surrogate key, owner name, revenue tier, company size, SLA flag."""
    return _written_table(StarBuild(spark, base_dir), "dim_account")


def dim_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact dimension: surrogate key, account name, contactability, preferred channel."""
    return _written_table(StarBuild(spark, base_dir), "dim_contact")


def dim_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """User dimension: surrogate key, display name, role, manager flag, login recency."""
    return _written_table(StarBuild(spark, base_dir), "dim_user")


def dim_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign dimension: surrogate key, owner name, ROI, budget use and the campaign's own rates."""
    return _written_table(StarBuild(spark, base_dir), "dim_campaign")


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension: live list-price statistics, price band, active pricing, price spread."""
    return _written_table(StarBuild(spark, base_dir), "dim_product")


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar from 2018-01-01 to 2030-12-31 with week, month, quarter and year attributes."""
    return StarBuild(spark, base_dir).dim_date


def fct_opportunity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal fact: enriched deals with account, owner and campaign keys and audit columns."""
    return _written_table(StarBuild(spark, base_dir), "fct_opportunity")


def fct_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case fact: enriched cases with account, contact and owner keys and audit columns."""
    return _written_table(StarBuild(spark, base_dir), "fct_case")


def fct_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lead fact: enriched leads with the owner key, owner conversion rate and audit columns."""
    return _written_table(StarBuild(spark, base_dir), "fct_lead")


def fct_opportunity_stage_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per recorded deal change, with deal and account names and stage flags."""
    return _written_table(StarBuild(spark, base_dir), "fct_opportunity_stage_history")


# -- building blocks exposed as jobs ----------------------------------------
def case_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per case id in the status log: number of changes, first and last change time."""
    return enrich.case_status_summary(StarBuild(spark, base_dir).staged("case_history"))


def product_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product id: live list-price minimum, maximum, mean and entry count."""
    return dimensions.product_price_stats(StarBuild(spark, base_dir).staged("pricebook_entry"))


def managers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-NULL manager ids of users."""
    return dimensions.managers(StarBuild(spark, base_dir).staged("user"))


# -- reports ------------------------------------------------------------------
def open_deals_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open pipeline by phase, stage label, account name and industry."""
    b = StarBuild(spark, base_dir)
    accounts = b.accounts.select(F.col("account_id").alias("_a_id"), "account_name",
                                 F.col("industry").alias("account_industry"))
    deals = enrich.with_stage(b.deals, b.opportunity_stages)
    return reports.open_deals_summary(
        deals.join(accounts, deals.account_id == accounts._a_id, "left"))


def lead_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leads per source and industry: converted and hot counts, conversion rate, mean days to convert."""
    return reports.lead_funnel(StarBuild(spark, base_dir).leads)


def sales_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and billing country: open pipeline, won revenue, win rate, deals per size band."""
    b = StarBuild(spark, base_dir)
    return reports.sales_performance(b.deals, b.accounts)


def support_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creation week and owner: case counts, mean resolution hours, SLA compliance, escalation rate."""
    b = StarBuild(spark, base_dir)
    return reports.support_operations(b.cases, b.users)


def account_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: contacts, deals, open pipeline, won revenue and case load."""
    b = StarBuild(spark, base_dir)
    return reports.account_360(b.accounts, b.staged("contact"), b.deals, b.cases)


def lead_conversion_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leakage-free training rows for lead-conversion prediction."""
    return reports.lead_conversion_features(StarBuild(spark, base_dir).leads)


def approx_resolution_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per priority."""
    return reports.approx_resolution_quantiles(StarBuild(spark, base_dir).cases)


def approx_distinct_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leads and estimated distinct companies per lead source."""
    return reports.approx_distinct_companies(StarBuild(spark, base_dir).staged("lead"))


# -- data checks -----------------------------------------------------------------
def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _by_model(checks: list[quality.Check]) -> dict[str, list[quality.Check]]:
    out: dict[str, list[quality.Check]] = {}
    for c in checks:
        out.setdefault(c.model, []).append(c)
    return out


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared-unique raw key values (and user names) seen more than once."""
    b = StarBuild(spark, base_dir)
    return _union([
        checks.check_unique(b.raw(c.model), c.column).select(
            F.lit(c.model).alias("table_name"), F.lit(c.column).alias("column_name"),
            "value", "occurrences")
        for c in quality.UNIQUE_KEY_CHECKS])


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where a declared not-null raw column is NULL; one pass per table."""
    b = StarBuild(spark, base_dir)
    parts = []
    for table, group in _by_model(quality.NOT_NULL_CHECKS).items():
        failing = F.array_compact(F.array(*[
            F.when(F.col(c.column).isNull(), F.lit(c.column)) for c in group]))
        parts.append(b.raw(table).select(
            F.lit(table).alias("table_name"), F.explode(failing).alias("column_name"),
            F.col("id").alias("row_id")))
    return _union(parts)


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside their allowed lists, with counts; one pass per model."""
    b = StarBuild(spark, base_dir)
    parts = []
    for name, group in _by_model(quality.ACCEPTED_CHECKS).items():
        bad = F.array_compact(F.array(*[
            F.when(F.col(c.column).isNotNull() & ~F.col(c.column).isin(list(c.values)),
                   F.struct(F.lit(c.column).alias("column_name"),
                            F.col(c.column).cast("string").alias("value")))
            for c in group]))
        rows = narrow_model(b, name, [c.column for c in group]).select(F.explode(bad).alias("_b")).select("_b.*")
        parts.append(rows.groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("occurrences")).select(
            F.lit(name).alias("model"), "column_name", "value", "occurrences"))
    return _union(parts)


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child key values with no parent row, per declared relationship."""
    b = StarBuild(spark, base_dir)
    return _union([
        checks.check_relationships(narrow_model(b, c.model, [c.column]), c.column,
                                   narrow_model(b, c.parent[0], [c.parent[1]]), c.parent[1])
        .select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                "value", "occurrences")
        for c in quality.RELATIONSHIP_CHECKS])


def check_unique_combination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column tuples seen more than once, per declared combination."""
    b = StarBuild(spark, base_dir)
    return _union([
        checks.check_unique_combination(narrow_model(b, c.model, list(c.columns)), list(c.columns))
        .select(F.lit(c.model).alias("model"), "columns", "tuple_text", "occurrences")
        for c in quality.COMBINATION_CHECKS])


def check_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged deal amounts and probabilities that are zero or negative; one pass."""
    opp = StarBuild(spark, base_dir).staged("opportunity")
    bad = F.array_compact(F.array(*[
        F.when(F.col(c.column) <= 0, F.struct(F.lit(c.column).alias("column_name"),
                                              F.col(c.column).cast("double").alias("failing_value")))
        for c in quality.POSITIVE_CHECKS]))
    return opp.select("opportunity_id", F.explode(bad).alias("_b")).select(
        "opportunity_id", "_b.column_name", "_b.failing_value")


def check_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact values outside their inclusive ranges."""
    b = StarBuild(spark, base_dir)
    row_ids = {"fct_opportunity": "opportunity_id", "fct_case": "case_id"}
    return _union([
        checks.check_between(narrow_model(b, c.model, [c.column]), c.column, c.low, c.high).select(
            F.lit(c.model).alias("model"), F.col(row_ids[c.model]).alias("row_id"),
            F.lit(c.column).alias("column_name"), "failing_value")
        for c in quality.BETWEEN_CHECKS])


def won_without_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check: won deals whose amount is missing, zero or negative."""
    return checks.won_without_amount(StarBuild(spark, base_dir).staged("opportunity"))


def negative_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check: deals with a negative amount."""
    return checks.negative_amounts(StarBuild(spark, base_dir).staged("opportunity"))


def converted_without_opportunity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check: staged converted leads without a converted opportunity id."""
    return checks.converted_without_opportunity(StarBuild(spark, base_dir).staged("lead"))


def fct_converted_without_opportunity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check: converted leads on the fact without a converted opportunity id."""
    return checks.fct_converted_without_opportunity(StarBuild(spark, base_dir).leads)


def closed_case_without_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check: closed cases on the fact without a closing time."""
    return checks.closed_case_without_date(StarBuild(spark, base_dir).cases)


def far_future_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check: deals closing more than five years after the run date."""
    b = StarBuild(spark, base_dir)
    return checks.far_future_close(b.deals, b.as_of)


def validate_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the four main sources and the NULL count of deal amounts."""
    b = StarBuild(spark, base_dir)
    parts = []
    for entity, table in [("account", "crm_account"), ("lead", "crm_lead"),
                          ("case", "crm_case")]:
        parts.append(b.staged(entity).agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit("row_count").alias("check_name"), F.lit(table).alias("table_name"),
            "total_rows", F.lit(None).cast("bigint").alias("null_count")))
    # One pass over deals gives both its row count and its NULL-amount count.
    opp = b.staged("opportunity").agg(
        F.count(F.lit(1)).alias("total_rows"),
        checks.count_true(F.col("amount").isNull()).cast("bigint").alias("null_count"))
    pair = F.array(
        F.struct(F.lit("row_count").alias("check_name"), F.col("total_rows"),
                 F.lit(None).cast("bigint").alias("null_count")),
        F.struct(F.lit("amount_nulls").alias("check_name"), F.col("total_rows"),
                 F.col("null_count")))
    parts.append(opp.select(F.explode(pair).alias("_r")).select(
        "_r.check_name", F.lit("crm_opportunity").alias("table_name"), "_r.total_rows",
        "_r.null_count"))
    df = _union(parts)
    status = (F.when(F.col("check_name") == "row_count",
                     F.when(F.col("total_rows") == 0, "warn").otherwise("ok"))
              .otherwise(F.when(F.col("null_count") > 0, "warn").otherwise("ok")))
    return df.withColumn("status", status)


def source_freshness(spark: SparkSession, base_dir: str, warn_hours: float = 24,
                     error_hours: float = 48) -> DataFrame:
    """Age of the newest load stamp of every raw table, with pass, warn or error."""
    b = StarBuild(spark, base_dir)
    return checks.source_freshness({t: b.raw(t) for t in CORE_TABLES}, b.as_of,
                                   warn_hours, error_hours)


def safe_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign cost ratio (actual / budgeted), NULL instead of a division error."""
    campaign = StarBuild(spark, base_dir).staged("campaign")
    return campaign.select("campaign_id",
                           safe_divide("actualcost", "budgetedcost").alias("cost_ratio"))


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every declared check over written models: failures, severity and status."""
    b = StarBuild(spark, base_dir)
    written = write_star(b, run_dir(spark, "data_quality_report"), publish=False)
    path = f"{written.root}/quality_report"
    quality.quality_report(spark, model_source(b, written.tables), b.as_of) \
        .write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def store_check_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing rows of every model check, stored partitioned by check, read back.

    The view ``crm_audit.check_failures`` always shows the latest run.
    """
    b = StarBuild(spark, base_dir)
    written = write_star(b, run_dir(spark, "store_check_failures"), publish=False)
    path = quality.write_failures(model_source(b, written.tables), b.as_of, written.root)
    publish_latest(spark, path, "check_failures", "crm_audit", f"{written.root}/crm_audit.db")
    return spark.read.parquet(path).select("model", "column_name", "test_name", "failing_row")


def build_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full build: staging views, 13 published tables, check report and stored failures."""
    return build.build_star_schema(spark, base_dir, run_dir(spark, "build_star_schema"),
                                   database="crm_dev")


def publish_documented_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the staged accounts, deals, leads and cases with descriptions in the catalog.

    Returns, per published table, its row count as stored and the number of
    columns that carry a description.
    """
    b = StarBuild(spark, base_dir)
    root = run_dir(spark, "publish_documented_tables")
    parts = []
    for entity in ("account", "opportunity", "lead", "case"):
        name = f"stg_{entity}"
        qualified = publish_table(b.staged(entity), name, f"{root}/{name}", "crm_docs",
                                  database_location=f"{root}/crm_docs.db")
        documented = sum(1 for f in spark.table(qualified).schema.fields
                         if f.metadata.get("comment"))
        parts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(qualified.replace("`", "")).alias("table_name"), "row_count",
            F.lit(documented).cast("bigint").alias("documented_columns")))
    return _union(parts)


# -- state: incremental facts and snapshots ---------------------------------------
def refresh_fact_opportunity_run(spark: SparkSession, base_dir: str, state_dir: str,
                                 as_of: _dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """One incremental run of the deal fact against the latest state in ``state_dir``."""
    previous = read_latest(spark, state_dir)
    nxt = refresh.refresh_fact_opportunity(previous, StarBuild(spark, base_dir, as_of))
    return spark.read.parquet(write_next(nxt, state_dir))


def refresh_stage_history_run(spark: SparkSession, base_dir: str, state_dir: str,
                              as_of: _dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """One incremental run of the stage-transition fact against ``state_dir``."""
    previous = read_latest(spark, state_dir)
    nxt = refresh.refresh_stage_history(previous, StarBuild(spark, base_dir, as_of))
    return spark.read.parquet(write_next(nxt, state_dir))


def snapshot_accounts_run(spark: SparkSession, base_dir: str, state_dir: str,
                          as_of: _dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """One snapshot run of accounts against the latest snapshot in ``state_dir``."""
    previous = read_latest(spark, state_dir)
    nxt = history.snapshot_account(previous, StarBuild(spark, base_dir).staged("account"), as_of)
    return spark.read.parquet(write_next(nxt, state_dir))


def snapshot_opportunities_run(spark: SparkSession, base_dir: str, state_dir: str,
                               as_of: _dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """One snapshot run of deals against the latest snapshot in ``state_dir``."""
    previous = read_latest(spark, state_dir)
    nxt = history.snapshot_opportunity(previous, StarBuild(spark, base_dir).staged("opportunity"),
                                       as_of)
    return spark.read.parquet(write_next(nxt, state_dir))


def maintain_fact_opportunity_run(build: StarBuild, state_dir: str) -> DataFrame:
    """One load of the deals of ``build`` into the exact deal fact in ``state_dir``.

    Deals that are new or modified since they were loaded are merged; a load
    without any leaves all rows as they are.
    """
    previous = read_latest(build.spark, state_dir)
    changed = build.staged("opportunity")
    if previous is not None:
        known = previous.select(F.col("opportunity_id").alias("_id"), F.col("last_modified_at").alias("_at"))
        changed = changed.join(known.hint("merge"), (F.col("opportunity_id") == F.col("_id")) & (F.col("lastmodifieddate") == F.col("_at")), "left_anti")
    fresh = build.spark.read.parquet(write_next(refresh.changed_facts(changed, build), f"{state_dir}/changed"))
    path = write_next(refresh.maintain_fact_opportunity(previous, fresh, build), state_dir)
    return build.spark.read.parquet(path).drop("loaded_for")


# -- streams --------------------------------------------------------------------
def stream_latest_deal_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the deal change log; per deal the latest stage and distinct changes."""
    return history_streams.run_latest_deal_stage(
        spark, base_dir, run_dir(spark, "stream_latest_deal_stage"))


def stream_case_status_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the case status log; distinct changes per event hour and status."""
    return history_streams.run_case_status_hourly(
        spark, base_dir, run_dir(spark, "stream_case_status_hourly"))


def stream_stage_history_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the deal change log into the stage-transition fact, batch by batch."""
    b = StarBuild(spark, base_dir)
    return history_streams.run_stage_history_refresh(
        spark, base_dir, b.staged("opportunity"), b.staged("account"),
        run_dir(spark, "stream_stage_history_refresh"), b.as_of)


def stalled_case_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the case status log; unfinished cases without a change for 24 hours."""
    return case_alerts.run_stalled_case_alerts(spark, base_dir, run_dir(spark, "stalled_case_alerts"))


# -- hierarchy and learning -------------------------------------------------------------
def account_ultimate_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level parent, depth and descendant count of every account."""
    shared_dir(spark)
    return hierarchy.account_ultimate_parent(StarBuild(spark, base_dir).staged("account"))


# Leads created before this instant train the model; later ones are scored.
MODEL_CUTOFF = _dt.datetime(2023, 7, 1)


def lead_conversion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a lead-conversion classifier on older leads, save it, score newer ones.

    The feature table is written once to the run folder and read back, so
    fitting (several passes) and scoring do not recompute the lead fact.
    """
    b = StarBuild(spark, base_dir)
    root = run_dir(spark, "lead_conversion_model")
    reports.lead_conversion_features(b.leads, "created_at").write.mode("errorifexists").parquet(f"{root}/features")
    stored = spark.read.parquet(f"{root}/features")
    learn.train(stored, MODEL_CUTOFF).write().save(f"{root}/model")
    return learn.score(PipelineModel.load(f"{root}/model"), stored, MODEL_CUTOFF)


def stage_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal stage-to-stage transition counts from the change log."""
    return reports.stage_transition_matrix(StarBuild(spark, base_dir).staged("opportunity_history"))


def daily_case_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open support cases per day and priority, up to the run date."""
    b = StarBuild(spark, base_dir)
    return reports.daily_case_backlog(b.cases, b.as_of)


def stage_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, shortest and longest stay of deals in each stage, from the change log."""
    return reports.stage_velocity(StarBuild(spark, base_dir).staged("opportunity_history"))


def campaign_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals and won revenue per campaign from the deal fact, beside the stored counters."""
    b = StarBuild(spark, base_dir)
    return reports.campaign_attribution(b.deals, b.campaigns)


def owner_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per owner and quarter: deals, revenue, pipeline, lead conversions and case load."""
    b = StarBuild(spark, base_dir)
    return reports.owner_scorecard(b.deals, b.leads, b.cases, b.users)


def rep_activity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly deal, lead and case activity per owner with the week-over-week change."""
    b = StarBuild(spark, base_dir)
    return reports.rep_activity_trend(b.deals, b.leads, b.cases, b.users, b.as_of.date())


def deal_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the open deal amount moved from month to month, from the change log."""
    b = StarBuild(spark, base_dir)
    return deal_log.deal_waterfall(b.staged("opportunity_history"), b.as_of)


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts at each quarter's start against amounts won by its end, per deal owner."""
    b = StarBuild(spark, base_dir)
    return deal_log.forecast_accuracy(b.staged("opportunity_history"), b.staged("opportunity"), b.as_of)


def missed_stage_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal changes that nightly incremental loads never store, because they arrive too late."""
    return deal_log.missed_stage_changes(StarBuild(spark, base_dir).staged("opportunity_history"))


def lead_source_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leads per creation month and source, with the deals and revenue they led to."""
    b = StarBuild(spark, base_dir)
    return reports.lead_source_revenue(b.staged("lead"), b.staged("opportunity"))


def team_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open and won deals of every user's whole team, at any distance."""
    shared_dir(spark)
    b = StarBuild(spark, base_dir)
    return hierarchy.team_rollup(b.staged("user"), b.staged("opportunity"))


def resolve_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which leads and contacts are the same person."""
    shared_dir(spark)
    b = StarBuild(spark, base_dir)
    return people.resolve_people(b.staged("lead"), b.staged("contact"))


# -- outlook and duplicates ---------------------------------------------------------------
def time_to_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long leads take to convert and deals to close, with open records counted fairly."""
    b = StarBuild(spark, base_dir)
    return outlook.time_to_outcome(b.staged("lead"), b.staged("opportunity"), b.as_of.date())


def stage_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance to win and expected hours left for deals in each stage."""
    return outlook.stage_outlook(StarBuild(spark, base_dir).staged("opportunity_history"))


def unusual_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days with far more or fewer new deals, leads or cases than usual."""
    b = StarBuild(spark, base_dir)
    return outlook.unusual_days({"deal": b.staged("opportunity"), "lead": b.staged("lead"), "case": b.staged("case")})


def similar_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that were entered more than once under equal or similar names."""
    shared_dir(spark)
    return duplicates.similar_accounts(StarBuild(spark, base_dir).staged("account"), lambda df: df.checkpoint())


def column_drift_run(spark: SparkSession, base_dir: str, state_dir: str) -> DataFrame:
    """Summarise the loads that ``state_dir`` does not know yet, and compare every load with earlier ones.

    A load is a month of ``systemmodstamp``.  Rows of months that have a summary
    are not read again, except for the latest month, which may have grown.
    """
    for table, columns in drift.WATCHED.items():
        folder = f"{state_dir}/{table}"
        known = committed_versions(spark, folder)
        rows = read_raw(spark, base_dir, table)
        if known:
            latest = spark.read.parquet(*known.values()).agg(F.max("load_month")).first()[0]
            rows = rows.where(F.col("systemmodstamp") >= F.lit(latest).cast("timestamp_ntz")) if latest else rows
        write_next(drift.summarize_loads(rows, table, columns).withColumn("run", F.lit(len(known))), folder)
    folders = [path for table in drift.WATCHED for path in committed_versions(spark, f"{state_dir}/{table}").values()]
    stored = spark.read.parquet(*folders)
    key = ["table_name", "column_name", "load_month"]
    newest = stored.groupBy(*key).agg(F.max_by(F.struct(*[c for c in stored.columns if c not in key]), "run").alias("s"))
    return drift.column_drift(newest.select(*key, "s.*"))


def column_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of watched columns from load to load, with summaries in a fresh folder."""
    return column_drift_run(spark, base_dir, run_dir(spark, "column_drift"))


def repeat_purchase_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accounts buy again, by the quarter of their first purchase."""
    return reports.repeat_purchase_cohorts(StarBuild(spark, base_dir).staged("opportunity"))


def case_revenue_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open deals of a case's account at the moment the case was raised."""
    b = StarBuild(spark, base_dir)
    return deal_log.case_revenue_at_risk(b.staged("case"), b.staged("opportunity"), b.staged("opportunity_history"))
