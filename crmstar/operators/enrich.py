"""Enrichment: one wide row per deal, case and lead.

Each model left-joins the entity to its parents (orphans keep their row with
NULL context), derives durations, outcomes and bands, and adds window
metrics per account, owner, company, quarter or segment.  Windows go through
``sliced_windows`` so that skewed keys (a NULL account, a web-intake owner, a
handful of quarters) never land in one task.

Joins to parents are plain left equi-joins without hints: parent tables grow
with the data, so adaptive execution picks broadcast or sort-merge from
runtime sizes and splits skewed partitions.  Only the two lookups, whose size
is fixed by code, are broadcast explicitly.

``deal_columns``, ``case_columns`` and ``lead_columns`` give the part that
comes from the record alone, without any join.  The ``*_context`` functions add
parents, windows and the parents' surrogate keys; the ``*_enriched`` models are
their published columns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    as_of_date,
    day_diff,
    flag,
    full_name,
    hour_diff,
    present,
    size_band,
    surrogate_key,
)
from .windows import (
    Lag,
    RowNumber,
    RunningSum,
    Total,
    amount_slice,
    hour_slice,
    sliced_windows,
)

OPPORTUNITY_ENRICHED_COLUMNS = [
    "opportunity_id", "accountid", "ownerid", "campaignid", "contactid", "opportunity_name",
    "opportunity_type", "stagename", "leadsource", "forecastcategory", "forecastcategoryname",
    "stage_label", "pipeline_phase", "stage_sort_order", "amount", "probability",
    "expectedrevenue", "totalopportunityquantity", "isclosed", "iswon", "isprivate",
    "hasopportunitylineitem", "closedate", "createddate", "lastmodifieddate",
    "laststagechangedate", "lastactivitydate", "fiscalyear", "fiscalquarter", "account_name",
    "account_industry", "account_type", "account_rating", "account_annual_revenue",
    "account_employee_count", "account_billing_country", "account_billing_state",
    "owner_full_name", "owner_title", "owner_department", "campaign_name", "campaign_type",
    "campaign_status", "days_to_close", "days_since_last_activity", "opportunity_outcome",
    "avg_unit_price", "deal_size_category", "is_large_deal", "rank_by_amount_in_account",
    "rank_by_recency_in_account", "total_account_pipeline", "prev_opportunity_stage",
    "running_won_amount_in_quarter",
]

CASE_ENRICHED_COLUMNS = [
    "case_id", "accountid", "contactid", "ownerid", "productid", "casenumber", "case_type",
    "case_status", "case_reason", "case_origin", "subject", "priority", "isclosed",
    "isescalated", "createddate", "closeddate", "lastmodifieddate", "slastartdate",
    "slaexitdate", "is_sla_violation", "account_name", "account_industry", "account_type",
    "contact_full_name", "contact_email", "contact_phone", "owner_full_name",
    "owner_department", "total_status_changes", "first_status_change_date",
    "last_status_change_date", "hours_to_resolve", "days_to_resolve", "resolved_within_sla",
    "is_high_priority", "resolution_speed", "case_recency_rank_in_account",
    "total_cases_for_account", "cases_by_type_for_account", "closed_cases_for_account",
    "prev_case_status",
]

LEAD_ENRICHED_COLUMNS = [
    "lead_id", "ownerid", "convertedaccountid", "convertedcontactid", "convertedopportunityid",
    "salutation", "firstname", "lastname", "lead_full_name", "title", "company", "industry",
    "leadsource", "lead_status", "rating", "annualrevenue", "numberofemployees",
    "product_interest", "current_generators", "number_of_locations", "email", "phone", "city",
    "state", "country", "isconverted", "isdeleted", "hasoptedoutofemail", "donotcall",
    "createddate", "converteddate", "lastmodifieddate", "lastactivitydate", "owner_full_name",
    "owner_department", "status_label", "status_is_active", "status_is_converted",
    "status_sort_order", "days_to_convert", "lead_lifecycle_stage", "is_hot_lead",
    "has_email", "has_phone", "recency_rank_for_owner", "total_leads_for_owner",
    "converted_leads_for_owner", "total_leads_from_company", "prev_lead_status_for_owner",
    "recency_rank_in_industry_source",
]

# Case priorities that count as high.
HIGH_PRIORITIES = ["High", "Critical"]


def _owner_context(user: DataFrame, *extra: str) -> DataFrame:
    cols = [F.col("user_id").alias("_owner_id"), surrogate_key("user_id").alias("owner_sk"),
            full_name("firstname", "lastname").alias("owner_full_name")]
    cols += [F.col(src).alias(dst) for src, dst in (e.split(":") for e in extra)]
    return user.select(*cols)


def case_status_summary(history: DataFrame) -> DataFrame:
    """Per case id in the status log: row count, first and last change time.

    Every row counts, including repeated and soft-deleted ones; the times
    ignore NULLs.  Partial aggregation keeps a hot case id cheap.
    """
    return history.groupBy("caseid").agg(
        F.count(F.lit(1)).alias("total_status_changes"),
        F.min("lastmodifieddate").alias("first_status_change_date"),
        F.max("lastmodifieddate").alias("last_status_change_date"),
    )


def deal_columns(opp: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Every deal's own fields with outcome, size band, unit price and durations."""
    amount, quantity = F.col("amount"), F.col("totalopportunityquantity")
    return opp.select(
        "opportunity_id", "accountid", "ownerid", "campaignid", "contactid",
        F.col("name").alias("opportunity_name"), F.col("type").alias("opportunity_type"),
        "stagename", "leadsource", "forecastcategory", "forecastcategoryname", "amount",
        "probability", "expectedrevenue", "totalopportunityquantity", "isclosed", "iswon",
        "isprivate", "hasopportunitylineitem", "closedate", "createddate", "lastmodifieddate",
        "laststagechangedate", "lastactivitydate", "fiscalyear", "fiscalquarter",
        day_diff("closedate", "createddate").alias("days_to_close"),
        F.datediff(as_of_date(as_of), F.col("lastactivitydate")).cast("bigint")
        .alias("days_since_last_activity"),
        (F.when(F.col("iswon"), "Won").when(F.col("isclosed"), "Lost").otherwise("Open"))
        .alias("opportunity_outcome"),
        F.when((quantity != 0) & quantity.isNotNull(), amount.cast("double") / quantity)
        .alias("avg_unit_price"),
        size_band(amount, 100000, 10000).alias("deal_size_category"),
        flag(amount >= F.lit(100000)).alias("is_large_deal"),
    )


def with_stage(deals: DataFrame, stages: DataFrame) -> DataFrame:
    """``deals`` with the label, phase and order of their stage."""
    s = F.broadcast(stages.select(
        F.col("stage_name").alias("_stage_name"), "stage_label", "pipeline_phase",
        F.col("sort_order").alias("stage_sort_order"),
    ))
    return deals.join(s, deals.stagename == s._stage_name, "left").drop("_stage_name")


def with_account_rankings(deals: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``deals`` with their ranks, total and previous stage within their account.

    ``source`` is the narrow table that statistics are read from, if not ``deals``.
    """
    source = deals if source is None else source
    amount, created, oid = F.col("amount"), F.col("createddate"), F.col("opportunity_id")
    w = sliced_windows(deals, ["accountid"], hour_slice(created), [
        RowNumber("rank_by_recency_in_account", created, oid, descending=True),
        Lag("prev_opportunity_stage", F.col("stagename"), created, oid),
        Total("total_account_pipeline", amount),
    ], stats_source=source)
    w = sliced_windows(w, ["accountid"], amount_slice(amount), [
        RowNumber("rank_by_amount_in_account", amount, oid, descending=True),
    ], stats_source=source, slice_nulls=True)
    return w.withColumn("total_account_pipeline", F.col("total_account_pipeline").cast("decimal(28,2)"))


def with_quarter_totals(deals: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``deals`` with the amount won so far in their fiscal quarter."""
    won_amount = F.when(F.col("iswon"), F.col("amount")).otherwise(F.lit(0))
    w = sliced_windows(deals, ["fiscalyear", "fiscalquarter"], hour_slice(F.col("createddate")), [
        RunningSum("running_won_amount_in_quarter", won_amount, F.col("createddate"), F.col("opportunity_id")),
    ], stats_source=deals if source is None else source)
    return w.withColumn("running_won_amount_in_quarter", F.col("running_won_amount_in_quarter").cast("decimal(28,2)"))


def opportunity_context(opp: DataFrame, account: DataFrame, user: DataFrame,
                        campaign: DataFrame, stages: DataFrame,
                        as_of: _dt.datetime) -> DataFrame:
    """Every deal with its parents, their surrogate keys (NULL for orphans) and rankings."""
    o = deal_columns(opp, as_of)
    # Windows depend on deal columns only: compute them before the parent joins,
    # with every statistics branch reading the narrow deal projection.
    ranked = with_quarter_totals(with_account_rankings(o, o), o)
    return with_parents(ranked, account, user, campaign, stages)


def with_parents(deals: DataFrame, account: DataFrame, user: DataFrame, campaign: DataFrame,
                 stages: DataFrame) -> DataFrame:
    """``deals`` with the context and surrogate keys of their account, owner, campaign and stage."""
    a = account.select(
        F.col("account_id").alias("_account_id"), surrogate_key("account_id").alias("account_sk"),
        F.col("name").alias("account_name"),
        F.col("industry").alias("account_industry"), F.col("type").alias("account_type"),
        F.col("rating").alias("account_rating"),
        F.col("annualrevenue").alias("account_annual_revenue"),
        F.col("numberofemployees").alias("account_employee_count"),
        F.col("billingcountry").alias("account_billing_country"),
        F.col("billingstate").alias("account_billing_state"),
    )
    u = _owner_context(user, "title:owner_title", "department:owner_department")
    c = campaign.select(
        F.col("campaign_id").alias("_campaign_id"),
        surrogate_key("campaign_id").alias("campaign_sk"), F.col("name").alias("campaign_name"),
        F.col("type").alias("campaign_type"), F.col("status").alias("campaign_status"),
    )
    df = (deals.join(a, deals.accountid == a._account_id, "left")
          .join(u, deals.ownerid == u._owner_id, "left")
          .join(c, deals.campaignid == c._campaign_id, "left"))
    return with_stage(df, stages)


def opportunity_enriched(opp: DataFrame, account: DataFrame, user: DataFrame,
                         campaign: DataFrame, stages: DataFrame,
                         as_of: _dt.datetime) -> DataFrame:
    """Every deal with account, owner, campaign and stage context and rankings."""
    return opportunity_context(opp, account, user, campaign, stages, as_of).select(
        *OPPORTUNITY_ENRICHED_COLUMNS)


def case_columns(case: DataFrame, sla_met_token: str = "false") -> DataFrame:
    """Every case's own fields with resolution time, speed, SLA outcome and priority flag.

    ``sla_met_token`` is the exact text of ``slaviolation__c`` that means the
    SLA was met; any other value on a closed case counts as a miss.
    """
    closed, h = F.col("isclosed"), F.col("hours_to_resolve")
    return case.select(
        "case_id", "accountid", "contactid", "ownerid", "productid", "casenumber",
        F.col("type").alias("case_type"), F.col("status").alias("case_status"),
        F.col("reason").alias("case_reason"), F.col("origin").alias("case_origin"),
        "subject", "priority", "isclosed", "isescalated", "createddate", "closeddate",
        "lastmodifieddate", "slastartdate", "slaexitdate",
        F.col("slaviolation__c").alias("is_sla_violation"),
        hour_diff("closeddate", "createddate").alias("hours_to_resolve"),
        day_diff("closeddate", "createddate").alias("days_to_resolve"),
        (F.when(closed & (F.col("slaviolation__c") == F.lit(sla_met_token)), F.lit(True))
         .when(closed, F.lit(False))).alias("resolved_within_sla"),
        flag(F.col("priority").isin(HIGH_PRIORITIES)).alias("is_high_priority"),
    ).withColumn("resolution_speed",
                 F.when(h <= 4, "Fast").when(h <= 24, "Normal").when(h > 24, "Slow")
                 .otherwise("Open"))


def case_context(case: DataFrame, account: DataFrame, contact: DataFrame, user: DataFrame,
                 history: DataFrame, sla_met_token: str = "false") -> DataFrame:
    """Every case with its log summary, parents, their surrogate keys and the account's load."""
    cs = case_columns(case, sla_met_token)
    summary = case_status_summary(history).withColumnRenamed("caseid", "_hist_case_id")
    a = account.select(
        F.col("account_id").alias("_account_id"), surrogate_key("account_id").alias("account_sk"),
        F.col("name").alias("account_name"),
        F.col("industry").alias("account_industry"), F.col("type").alias("account_type"),
    )
    ct = contact.select(
        F.col("contact_id").alias("_contact_id"), surrogate_key("contact_id").alias("contact_sk"),
        full_name("firstname", "lastname").alias("contact_full_name"),
        F.col("email").alias("contact_email"), F.col("phone").alias("contact_phone"),
    )
    u = _owner_context(user, "department:owner_department")
    closed = F.col("isclosed")
    created, cid = F.col("createddate"), F.col("case_id")
    hourly = hour_slice(created)
    w = sliced_windows(cs, ["accountid"], hourly, [
        RowNumber("case_recency_rank_in_account", created, cid, descending=True),
        Total("total_cases_for_account"),
        Total("closed_cases_for_account", F.when(closed, F.lit(1)).otherwise(F.lit(0))),
        Lag("prev_case_status", F.col("case_status"), created, cid),
    ], stats_source=cs)
    w = sliced_windows(w, ["accountid", "case_type"], hourly, [
        Total("cases_by_type_for_account"),
    ], stats_source=cs)

    df = (w.join(a, w.accountid == a._account_id, "left")
          .join(ct, w.contactid == ct._contact_id, "left")
          .join(u, w.ownerid == u._owner_id, "left")
          .join(summary, w.case_id == summary._hist_case_id, "left"))
    return df.withColumn("closed_cases_for_account",
                         F.col("closed_cases_for_account").cast("bigint"))


def case_enriched(case: DataFrame, account: DataFrame, contact: DataFrame, user: DataFrame,
                  history: DataFrame, sla_met_token: str = "false") -> DataFrame:
    """Every case with history summary, parents, resolution time, SLA and load."""
    return case_context(case, account, contact, user, history, sla_met_token).select(
        *CASE_ENRICHED_COLUMNS)


def lead_columns(lead: DataFrame) -> DataFrame:
    """Every lead's own fields with lifecycle stage, conversion time and contact flags."""
    return lead.select(
        "lead_id", "ownerid", "convertedaccountid", "convertedcontactid",
        "convertedopportunityid", "salutation", "firstname", "lastname",
        full_name("firstname", "lastname").alias("lead_full_name"), "title", "company",
        "industry", "leadsource", F.col("status").alias("lead_status"), "rating",
        "annualrevenue", "numberofemployees",
        F.col("productinterest__c").alias("product_interest"),
        F.col("currentgenerators__c").alias("current_generators"),
        F.col("numberoflocations__c").alias("number_of_locations"), "email", "phone", "city",
        "state", "country", "isconverted", "isdeleted", "hasoptedoutofemail", "donotcall",
        "createddate", "converteddate", "lastmodifieddate", "lastactivitydate",
        day_diff("converteddate", "createddate").alias("days_to_convert"),
        (F.when(F.col("isconverted"), "Converted").when(F.col("isdeleted"), "Deleted")
         .otherwise("Active")).alias("lead_lifecycle_stage"),
        flag((F.col("rating") == F.lit("Hot")) & F.col("lastactivitydate").isNotNull())
        .alias("is_hot_lead"),
        present("email").alias("has_email"), present("phone").alias("has_phone"),
    )


def lead_context(lead: DataFrame, user: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every lead with its status, its owner, the owner's surrogate key and windows."""
    ld = lead_columns(lead)
    u = _owner_context(user, "department:owner_department")
    st = F.broadcast(statuses.select(
        F.col("lead_status").alias("_status"), "status_label",
        F.col("is_active").alias("status_is_active"),
        F.col("is_converted").alias("status_is_converted"),
        F.col("sort_order").alias("status_sort_order"),
    ))
    created, lid = F.col("createddate"), F.col("lead_id")
    hourly = hour_slice(created)
    w = sliced_windows(ld, ["ownerid"], hourly, [
        RowNumber("recency_rank_for_owner", created, lid, descending=True),
        Total("total_leads_for_owner"),
        Total("converted_leads_for_owner",
              F.when(F.col("isconverted"), F.lit(1)).otherwise(F.lit(0))),
        Lag("prev_lead_status_for_owner", F.col("lead_status"), created, lid),
    ], stats_source=ld)
    w = sliced_windows(w, ["company"], hourly, [Total("total_leads_from_company")],
                       stats_source=ld)
    w = sliced_windows(w, ["industry", "leadsource"], hourly, [
        RowNumber("recency_rank_in_industry_source", created, lid, descending=True),
    ], stats_source=ld)

    df = (w.join(u, w.ownerid == u._owner_id, "left")
          .join(st, w.lead_status == st._status, "left"))
    return df.withColumn("converted_leads_for_owner",
                         F.col("converted_leads_for_owner").cast("bigint"))


def lead_enriched(lead: DataFrame, user: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every lead with owner and status context, lifecycle, flags and windows."""
    return lead_context(lead, user, statuses).select(*LEAD_ENRICHED_COLUMNS)
