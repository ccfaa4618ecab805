"""Dimensions: one row per account, contact, user, campaign and product.

Each dimension is rebuilt whole (Type 1) from the staged entity, keyed by an
MD5 surrogate key of the natural id, with renamed columns and derived bands
and flags.  Flags are never NULL.  Parent lookups are left joins, so an
orphan keeps its row with NULL context.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_of_date, flag, full_name, pct, present, surrogate_key

DIM_ACCOUNT_COLUMNS = [
    "account_sk", "account_id", "account_name", "account_type", "industry", "rating",
    "website", "account_number", "ownership", "ticker_symbol", "description",
    "annual_revenue", "number_of_employees", "billing_street", "billing_city",
    "billing_state", "billing_postal_code", "billing_country", "sla_tier",
    "sla_expiration_date", "sla_serial_number", "customer_priority", "is_active", "owner_id",
    "owner_full_name", "parent_account_id", "created_at", "last_modified_at", "account_tier",
    "is_enterprise", "has_sla", "company_size",
]


def _renamed(pairs: list[tuple[str, str]]):
    return [F.col(src).alias(dst) for src, dst in pairs]


def with_owner_name(df: DataFrame, user: DataFrame) -> DataFrame:
    """``df`` with the full name of the user in ``owner_id``; NULL if unknown."""
    owners = user.select(F.col("user_id").alias("_owner_id"),
                         full_name("firstname", "lastname").alias("owner_full_name"))
    return df.join(owners, df.owner_id == owners._owner_id, "left").drop("_owner_id")


def account_columns(account: DataFrame) -> DataFrame:
    """Accounts' own fields with revenue tier, company size and SLA flag."""
    a = account.select(
        surrogate_key("account_id").alias("account_sk"), "account_id",
        *_renamed([
            ("name", "account_name"), ("type", "account_type")]),
        "industry", "rating", "website", F.col("accountnumber").alias("account_number"),
        "ownership", F.col("tickersymbol").alias("ticker_symbol"), "description",
        *_renamed([
            ("annualrevenue", "annual_revenue"), ("numberofemployees", "number_of_employees"),
            ("billingstreet", "billing_street"), ("billingcity", "billing_city"),
            ("billingstate", "billing_state"), ("billingpostalcode", "billing_postal_code"),
            ("billingcountry", "billing_country"), ("sla__c", "sla_tier"),
            ("slaexpirationdate__c", "sla_expiration_date"),
            ("slaserialnumber__c", "sla_serial_number"),
            ("customerpriority__c", "customer_priority"), ("active__c", "is_active"),
            ("ownerid", "owner_id"), ("parentid", "parent_account_id"),
            ("createddate", "created_at"), ("lastmodifieddate", "last_modified_at")]),
    )
    revenue = F.col("annual_revenue")
    employees = F.col("number_of_employees")
    return a.withColumns({
        "account_tier": (F.when(revenue >= F.lit(1_000_000_000), "Enterprise")
                         .when(revenue >= F.lit(100_000_000), "Mid-Market")
                         .when(revenue >= F.lit(10_000_000), "SMB").otherwise("Other")),
        "is_enterprise": flag(revenue >= F.lit(1_000_000_000)),
        "has_sla": present("sla_tier"),
        "company_size": company_size(employees),
    })


def dim_account(account: DataFrame, user: DataFrame) -> DataFrame:
    """Accounts with owner name, revenue tier, company size and SLA flag."""
    return with_owner_name(account_columns(account), user).select(*DIM_ACCOUNT_COLUMNS)


def company_size(employees) -> F.Column:
    """Employee-count band: >= 1000 Large, >= 100 Medium, > 0 Small, else Unknown."""
    return (F.when(employees >= F.lit(1000), "Large").when(employees >= F.lit(100), "Medium")
            .when(employees > F.lit(0), "Small").otherwise("Unknown"))


DIM_CONTACT_COLUMNS = [
    "contact_sk", "contact_id", "salutation", "first_name", "last_name", "full_name", "title",
    "department", "email", "phone", "mobile_phone", "mailing_street", "mailing_city",
    "mailing_state", "mailing_postal_code", "mailing_country", "lead_source", "birthdate",
    "has_opted_out_of_email", "has_opted_out_of_fax", "do_not_call", "contact_level",
    "languages", "account_id", "account_name", "owner_id", "reports_to_id", "created_at",
    "last_modified_at", "is_contactable", "preferred_contact_method", "has_email", "has_phone",
]


def dim_contact(contact: DataFrame, account: DataFrame) -> DataFrame:
    """Contacts with account name, contactability and preferred channel.

    The Mobile channel ignores do-not-call: only e-mail opt-out and
    do-not-call gate the Email and Phone channels.
    """
    c = contact.select(*_contact_cols())
    accounts = account.select(F.col("account_id").alias("_account_id"),
                              F.col("name").alias("account_name"))
    df = c.join(accounts, c.account_id == accounts._account_id, "left")
    email_ok = present("email") & flag(F.col("has_opted_out_of_email") == F.lit(False))
    phone_ok = present("phone") & flag(F.col("do_not_call") == F.lit(False))
    df = df.withColumns({
        "is_contactable": flag(email_ok & (F.col("do_not_call") == F.lit(False))),
        "preferred_contact_method": (F.when(email_ok, "Email").when(phone_ok, "Phone")
                                     .when(present("mobile_phone"), "Mobile")
                                     .otherwise("None")),
        "has_email": present("email"),
        "has_phone": present("phone"),
    })
    return df.select(*DIM_CONTACT_COLUMNS)


def _contact_cols():
    return [
        surrogate_key("contact_id").alias("contact_sk"), F.col("contact_id"),
        F.col("salutation"), F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        full_name("firstname", "lastname").alias("full_name"), F.col("title"),
        F.col("department"), F.col("email"), F.col("phone"),
        F.col("mobilephone").alias("mobile_phone"),
        F.col("mailingstreet").alias("mailing_street"),
        F.col("mailingcity").alias("mailing_city"),
        F.col("mailingstate").alias("mailing_state"),
        F.col("mailingpostalcode").alias("mailing_postal_code"),
        F.col("mailingcountry").alias("mailing_country"),
        F.col("leadsource").alias("lead_source"), F.col("birthdate"),
        F.col("hasoptedoutofemail").alias("has_opted_out_of_email"),
        F.col("hasoptedoutoffax").alias("has_opted_out_of_fax"),
        F.col("donotcall").alias("do_not_call"), F.col("level__c").alias("contact_level"),
        F.col("languages__c").alias("languages"), F.col("accountid").alias("account_id"),
        F.col("ownerid").alias("owner_id"), F.col("reportstoid").alias("reports_to_id"),
        F.col("createddate").alias("created_at"),
        F.col("lastmodifieddate").alias("last_modified_at"),
    ]


DIM_USER_COLUMNS = [
    "user_sk", "user_id", "username", "first_name", "last_name", "full_name", "alias", "title",
    "department", "division", "company_name", "employee_number", "email", "phone",
    "mobile_phone", "user_type", "is_active", "is_forecast_enabled", "timezone", "locale",
    "language", "user_role_id", "role_name", "manager_id", "profile_id", "last_login_at",
    "created_at", "last_modified_at", "is_manager", "days_since_last_login",
    "is_standard_active_user",
]


def managers(user: DataFrame) -> DataFrame:
    """Distinct non-NULL manager ids (whether or not they exist as users)."""
    return user.select("managerid").where(F.col("managerid").isNotNull()).distinct()


def display_name() -> Column:
    """First and last name, else the one that is known, else the user name."""
    return F.coalesce(full_name("firstname", "lastname"), F.col("lastname"), F.col("firstname"),
                      F.col("username"))


def user_names(user: DataFrame) -> DataFrame:
    """Key, id and display name of every user, as in the user dimension."""
    return user.select(surrogate_key("user_id").alias("user_sk"), "user_id", display_name().alias("full_name"))


def dim_user(user: DataFrame, role: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Users with display name, role name, manager flag and login recency.

    A user is a manager when their id appears as someone's manager id,
    including a user who manages only themself.
    """
    u = user.select(
        surrogate_key("user_id").alias("user_sk"), "user_id", "username",
        F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"),
        display_name().alias("full_name"),
        "alias", "title", "department", "division",
        F.col("companyname").alias("company_name"),
        F.col("employeenumber").alias("employee_number"), "email", "phone",
        F.col("mobilephone").alias("mobile_phone"), F.col("usertype").alias("user_type"),
        F.col("isactive").alias("is_active"),
        F.col("forecastenabled").alias("is_forecast_enabled"),
        F.col("timezonesidkey").alias("timezone"), F.col("localesidkey").alias("locale"),
        F.col("languagelocalekey").alias("language"),
        F.col("userroleid").alias("user_role_id"), F.col("managerid").alias("manager_id"),
        F.col("profileid").alias("profile_id"), F.col("lastlogindate").alias("last_login_at"),
        F.col("createddate").alias("created_at"),
        F.col("lastmodifieddate").alias("last_modified_at"),
    )
    roles = role.select(F.col("user_role_id").alias("_role_id"), F.col("name").alias("role_name"))
    mgr = managers(user).select(F.col("managerid").alias("_manager_id"))
    df = (u.join(roles, u.user_role_id == roles._role_id, "left")
          .join(mgr, u.user_id == mgr._manager_id, "left"))
    df = df.withColumns({
        "is_manager": F.col("_manager_id").isNotNull(),
        "days_since_last_login": F.datediff(as_of_date(as_of),
                                            F.to_date("last_login_at")).cast("bigint"),
        "is_standard_active_user": flag(F.col("is_active")
                                        & (F.col("user_type") == F.lit("Standard"))),
    })
    return df.select(*DIM_USER_COLUMNS)


DIM_CAMPAIGN_COLUMNS = [
    "campaign_sk", "campaign_id", "campaign_name", "campaign_type", "campaign_status",
    "is_active", "description", "start_date", "end_date", "budgeted_cost", "actual_cost",
    "expected_revenue", "number_sent", "number_of_leads", "number_of_converted_leads",
    "number_of_contacts", "number_of_responses", "number_of_opportunities",
    "number_of_won_opportunities", "amount_all_opportunities", "amount_won_opportunities",
    "owner_id", "owner_full_name", "parent_campaign_id", "created_at", "last_modified_at",
    "campaign_roi_pct", "budget_utilization_pct", "is_over_budget",
    "lead_conversion_rate_pct", "opportunity_win_rate_pct",
]


def campaign_columns(campaign: DataFrame) -> DataFrame:
    """Campaigns' own fields with ROI, budget use and the campaign's own rates.

    ROI is measured against the budgeted cost; every rate uses the
    campaign's stored counters, no other table is counted.
    """
    c = campaign.select(
        surrogate_key("campaign_id").alias("campaign_sk"), "campaign_id",
        F.col("name").alias("campaign_name"), F.col("type").alias("campaign_type"),
        F.col("status").alias("campaign_status"), F.col("isactive").alias("is_active"),
        "description", F.col("startdate").alias("start_date"),
        F.col("enddate").alias("end_date"), F.col("budgetedcost").alias("budgeted_cost"),
        F.col("actualcost").alias("actual_cost"),
        F.col("expectedrevenue").alias("expected_revenue"),
        F.col("numbersent").alias("number_sent"),
        F.col("numberofleads").alias("number_of_leads"),
        F.col("numberofconvertedleads").alias("number_of_converted_leads"),
        F.col("numberofcontacts").alias("number_of_contacts"),
        F.col("numberofresponses").alias("number_of_responses"),
        F.col("numberofopportunities").alias("number_of_opportunities"),
        F.col("numberofwonopportunities").alias("number_of_won_opportunities"),
        F.col("amountallopportunities").alias("amount_all_opportunities"),
        F.col("amountwonopportunities").alias("amount_won_opportunities"),
        F.col("ownerid").alias("owner_id"), F.col("parentid").alias("parent_campaign_id"),
        F.col("createddate").alias("created_at"),
        F.col("lastmodifieddate").alias("last_modified_at"),
    )
    budget, actual = F.col("budgeted_cost"), F.col("actual_cost")
    return c.withColumns({
        "campaign_roi_pct": pct(F.col("amount_won_opportunities") - actual, budget),
        "budget_utilization_pct": pct(actual, budget),
        "is_over_budget": flag(actual > budget),
        "lead_conversion_rate_pct": pct("number_of_converted_leads", "number_of_leads"),
        "opportunity_win_rate_pct": pct("number_of_won_opportunities",
                                        "number_of_opportunities"),
    })


def dim_campaign(campaign: DataFrame, user: DataFrame) -> DataFrame:
    """Campaigns with owner name, ROI, budget use and the campaign's own rates."""
    return with_owner_name(campaign_columns(campaign), user).select(*DIM_CAMPAIGN_COLUMNS)


def product_price_stats(pricebook: DataFrame) -> DataFrame:
    """Per product id: live list-price min, max, mean (double) and live entry count.

    Live means active and not deleted; a NULL in either flag drops the
    entry.  The filter sits below the aggregate so it reaches the scan.
    """
    live = pricebook.where(F.col("isactive") & ~F.col("isdeleted"))
    return live.groupBy("product2id").agg(
        F.min("unitprice").alias("min_unit_price"),
        F.max("unitprice").alias("max_unit_price"),
        (F.sum("unitprice").cast("double") / F.count("unitprice")).alias("avg_unit_price"),
        F.count(F.lit(1)).alias("pricebook_entry_count"),
    )


DIM_PRODUCT_COLUMNS = [
    "product_sk", "product_id", "product_name", "product_code", "sku", "product_family",
    "product_type", "product_class", "unit_of_measure", "description", "is_active",
    "is_archived", "min_unit_price", "max_unit_price", "avg_unit_price",
    "pricebook_entry_count", "created_at", "last_modified_at", "price_range",
    "has_active_pricing", "price_variance_pct",
]


def dim_product(product: DataFrame, pricebook: DataFrame) -> DataFrame:
    """Products with live price statistics, price band and price spread.

    A product without live prices keeps NULL statistics (not 0).  The
    spread is (max - min) / max in percent, not a statistical variance.
    """
    p = product.select(
        surrogate_key("product_id").alias("product_sk"), "product_id",
        F.col("name").alias("product_name"), F.col("productcode").alias("product_code"),
        F.col("stockkeepingunit").alias("sku"), F.col("family").alias("product_family"),
        F.col("type").alias("product_type"), F.col("productclass").alias("product_class"),
        F.col("quantityunitofmeasure").alias("unit_of_measure"), "description",
        F.col("isactive").alias("is_active"), F.col("isarchived").alias("is_archived"),
        F.col("createddate").alias("created_at"),
        F.col("lastmodifieddate").alias("last_modified_at"),
    )
    stats = product_price_stats(pricebook).withColumnRenamed("product2id", "_product_id")
    df = p.join(stats, p.product_id == stats._product_id, "left")
    mean, high, low = F.col("avg_unit_price"), F.col("max_unit_price"), F.col("min_unit_price")
    df = df.withColumns({
        "price_range": (F.when(mean >= F.lit(10000), "Premium")
                        .when(mean >= F.lit(1000), "Standard")
                        .when(mean > F.lit(0), "Budget").otherwise("Unpriced")),
        "has_active_pricing": flag(F.col("pricebook_entry_count") > F.lit(0)),
        "price_variance_pct": F.when(high > F.lit(0), pct(high - low, high)),
    })
    return df.select(*DIM_PRODUCT_COLUMNS)
