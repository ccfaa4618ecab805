"""Facts: deals, cases, leads and deal stage transitions.

A fact is its enriched row under published column names, with the surrogate
keys of its parents and audit columns.  The keys come from the parents that
the enrichment joined, so an orphan reference has a NULL key, never a hash of
an id that exists nowhere.

``deal_facts``, ``case_facts`` and ``lead_facts`` give the columns that come from
the record alone, without joins or windows: all that most reports need.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import audit_columns, flag, pct, surrogate_key

AUDIT = ["loaded_at", "model_name", "environment", "loaded_date"]

FCT_OPPORTUNITY_COLUMNS = [
    "opportunity_sk", "opportunity_id", "account_sk", "owner_sk", "campaign_sk", "account_id",
    "owner_id", "campaign_id", "contact_id", "opportunity_name", "opportunity_type",
    "stagename", "stage_label", "pipeline_phase", "stage_sort_order", "lead_source",
    "forecast_category", "forecast_category_name", "account_name", "account_industry",
    "account_billing_country", "owner_full_name", "owner_department", "campaign_name",
    "campaign_type", "amount", "probability", "expected_revenue", "total_quantity",
    "avg_unit_price", "is_closed", "is_won", "is_private", "opportunity_outcome",
    "deal_size_category", "is_large_deal", "close_date", "created_at", "last_modified_at",
    "last_stage_change_date", "fiscal_year", "fiscal_quarter", "days_to_close",
    "days_since_last_activity", "rank_by_amount_in_account", "rank_by_recency_in_account",
    "total_account_pipeline", "prev_opportunity_stage", "running_won_amount_in_quarter",
    *AUDIT,
]


# Fact column -> enriched column, where the names differ.
DEAL_NAMES = {
    "account_id": "accountid", "owner_id": "ownerid", "campaign_id": "campaignid",
    "contact_id": "contactid", "lead_source": "leadsource",
    "forecast_category": "forecastcategory", "forecast_category_name": "forecastcategoryname",
    "expected_revenue": "expectedrevenue", "total_quantity": "totalopportunityquantity",
    "is_closed": "isclosed", "is_won": "iswon", "is_private": "isprivate",
    "close_date": "closedate", "created_at": "createddate",
    "last_modified_at": "lastmodifieddate", "last_stage_change_date": "laststagechangedate",
    "fiscal_year": "fiscalyear", "fiscal_quarter": "fiscalquarter",
}


def _published(df: DataFrame, columns: list[str], names: dict[str, str]) -> DataFrame:
    """The ``columns`` of a fact that ``df`` can give, under their published names."""
    have = set(df.columns)
    return df.select(*[F.col(names.get(c, c)).alias(c) for c in columns if names.get(c, c) in have])


def deal_facts(deals: DataFrame) -> DataFrame:
    """The deal fact's columns that ``enrich.deal_columns`` (or more) holds."""
    return _published(deals.withColumn("opportunity_sk", surrogate_key("opportunity_id")),
                      FCT_OPPORTUNITY_COLUMNS, DEAL_NAMES)


def fct_opportunity(deals: DataFrame, as_of: _dt.datetime, environment: str = "dev") -> DataFrame:
    """Deal fact from ``enrich.opportunity_context``: keys of account, owner and campaign, audit columns."""
    return audit_columns(deal_facts(deals), "fct_opportunity", as_of, environment).select(
        *FCT_OPPORTUNITY_COLUMNS)


FCT_CASE_COLUMNS = [
    "case_sk", "case_id", "case_number", "account_sk", "contact_sk", "owner_sk", "account_id",
    "contact_id", "owner_id", "product_id", "case_type", "case_status", "case_reason",
    "case_origin", "subject", "priority", "account_name", "account_industry",
    "contact_full_name", "contact_email", "owner_full_name", "owner_department", "is_closed",
    "is_escalated", "is_sla_violation", "resolved_within_sla", "is_high_priority",
    "resolution_speed", "created_at", "closed_at", "last_modified_at", "sla_start_date",
    "sla_exit_date", "hours_to_resolve", "days_to_resolve", "total_status_changes",
    "first_status_change_date", "last_status_change_date", "case_recency_rank_in_account",
    "total_cases_for_account", "cases_by_type_for_account", "closed_cases_for_account",
    "prev_case_status", *AUDIT,
]


CASE_NAMES = {
    "case_number": "casenumber", "account_id": "accountid", "contact_id": "contactid",
    "owner_id": "ownerid", "product_id": "productid", "is_closed": "isclosed",
    "is_escalated": "isescalated", "created_at": "createddate", "closed_at": "closeddate",
    "last_modified_at": "lastmodifieddate", "sla_start_date": "slastartdate",
    "sla_exit_date": "slaexitdate",
}


def case_facts(cases: DataFrame) -> DataFrame:
    """The case fact's columns that ``enrich.case_columns`` (or more) holds."""
    return _published(cases.withColumn("case_sk", surrogate_key("case_id")),
                      FCT_CASE_COLUMNS, CASE_NAMES)


def fct_case(cases: DataFrame, as_of: _dt.datetime, environment: str = "dev") -> DataFrame:
    """Case fact from ``enrich.case_context``: keys of account, contact and owner, audit columns."""
    return audit_columns(case_facts(cases), "fct_case", as_of, environment).select(*FCT_CASE_COLUMNS)


FCT_LEAD_COLUMNS = [
    "lead_sk", "lead_id", "owner_sk", "owner_id", "converted_account_id",
    "converted_contact_id", "converted_opportunity_id", "lead_full_name", "title", "company",
    "industry", "lead_source", "lead_status", "status_label", "status_sort_order", "rating",
    "product_interest", "annual_revenue", "number_of_employees", "city", "state", "country",
    "email", "phone", "owner_full_name", "owner_department", "is_converted",
    "has_opted_out_of_email", "do_not_call", "is_hot_lead", "has_email", "has_phone",
    "lead_lifecycle_stage", "created_at", "converted_at", "last_modified_at",
    "last_activity_at", "days_to_convert", "recency_rank_for_owner", "total_leads_for_owner",
    "converted_leads_for_owner", "total_leads_from_company", "prev_lead_status_for_owner",
    "recency_rank_in_industry_source", "owner_conversion_rate_pct", *AUDIT,
]


LEAD_NAMES = {
    "owner_id": "ownerid", "converted_account_id": "convertedaccountid",
    "converted_contact_id": "convertedcontactid",
    "converted_opportunity_id": "convertedopportunityid", "lead_source": "leadsource",
    "annual_revenue": "annualrevenue", "number_of_employees": "numberofemployees",
    "is_converted": "isconverted", "has_opted_out_of_email": "hasoptedoutofemail",
    "do_not_call": "donotcall", "created_at": "createddate", "converted_at": "converteddate",
    "last_modified_at": "lastmodifieddate", "last_activity_at": "lastactivitydate",
}


def lead_facts(leads: DataFrame) -> DataFrame:
    """The lead fact's columns that ``enrich.lead_columns`` (or more) holds."""
    return _published(leads.withColumn("lead_sk", surrogate_key("lead_id")),
                      FCT_LEAD_COLUMNS, LEAD_NAMES)


def fct_lead(leads: DataFrame, as_of: _dt.datetime, environment: str = "dev") -> DataFrame:
    """Lead fact from ``enrich.lead_context``, with the owner's key and conversion rate (which
    counts the lead itself)."""
    df = lead_facts(leads).withColumn(
        "owner_conversion_rate_pct", pct("converted_leads_for_owner", "total_leads_for_owner"))
    return audit_columns(df, "fct_lead", as_of, environment).select(*FCT_LEAD_COLUMNS)


FCT_STAGE_HISTORY_COLUMNS = [
    "history_sk", "opportunity_history_id", "opportunity_id", "opportunity_name",
    "account_name", "to_stage", "from_stage", "amount", "probability", "closedate",
    "forecastcategory", "created_at", "isdeleted", "is_first_stage", "is_final_stage", *AUDIT,
]

# Stages that end a deal.
FINAL_STAGES = ["Closed Won", "Closed Lost"]


def fct_opportunity_stage_history(history: DataFrame, opp: DataFrame, account: DataFrame,
                                  as_of: _dt.datetime, environment: str = "dev") -> DataFrame:
    """One row per recorded deal change, with deal and account names and stage flags.

    ``from_stage`` is the stored previous stage, not derived from neighbouring
    rows; repeated history rows stay repeated.
    """
    h = history
    o = opp.select(F.col("opportunity_id").alias("_o_id"), F.col("name").alias("opportunity_name"),
                   F.col("accountid").alias("_o_account"))
    a = account.select(F.col("account_id").alias("_a_id"), F.col("name").alias("account_name"))
    # Names are attached to deals first (deal-sized join), then the change log
    # meets one narrow row per deal: the log, the largest table, joins once.
    names = o.join(a, o._o_account == a._a_id, "left").select("_o_id", "opportunity_name",
                                                               "account_name")
    df = h.join(names, h.opportunityid == names._o_id, "left")
    df = df.select(
        surrogate_key("opportunity_history_id").alias("history_sk"), "opportunity_history_id",
        F.col("opportunityid").alias("opportunity_id"), "opportunity_name", "account_name",
        F.col("stagename").alias("to_stage"),
        F.col("fromopportunitystagename").alias("from_stage"), "amount", "probability",
        "closedate", "forecastcategory", F.col("createddate").alias("created_at"), "isdeleted",
    )
    df = df.withColumns({
        "is_first_stage": F.col("from_stage").isNull(),
        "is_final_stage": flag(F.col("to_stage").isin(FINAL_STAGES)),
    })
    return (audit_columns(df, "fct_opportunity_stage_history", as_of, environment)
            .select(*FCT_STAGE_HISTORY_COLUMNS))
