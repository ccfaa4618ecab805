"""Reports over the facts: pipeline, funnel, sales, support, account overview,
training features and approximate dashboard statistics.

Reports aggregate first and join dimensions afterwards, so a join only ever
sees one row per group; aggregates are split into partial and final stages
by Spark, which keeps hot accounts, owners and sources cheap.

A parameter named after a fact or dimension takes any table with the columns
used here; callers pass the record's own columns where those are enough, so
that no parent is joined in vain.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import mean_of, micros_between, pct
from .dimensions import company_size
from .windows import CountBefore, Lag, hour_slice, sliced_windows


def count_if(condition: Column) -> Column:
    """Rows where ``condition`` is true (NULL counts as false); 0 on no rows."""
    return F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _money_sum(c: Column) -> Column:
    return F.sum(c).cast("decimal(28,2)")


# Display order of pipeline phases; anything else (NULL included) sorts after.
PHASE_ORDER = ["Early", "Mid", "Late"]


def open_deals_summary(fct_opportunity: DataFrame) -> DataFrame:
    """Open deals by phase, stage label, account name and industry.

    Deals whose ``is_closed`` is NULL are left out with the closed ones.
    ``won_amount`` is summed after closed deals are removed, so it is 0
    unless an open deal is flagged won.
    """
    open_deals = fct_opportunity.where(F.col("is_closed") == F.lit(False))
    amount = F.col("amount")
    agg = open_deals.groupBy("pipeline_phase", "stage_label", "account_name",
                             "account_industry").agg(
        F.count(F.lit(1)).alias("opportunity_count"),
        _money_sum(amount).alias("total_amount"),
        mean_of(amount).alias("avg_amount"),
        _money_sum(F.when(F.col("is_won"), amount).otherwise(F.lit(0))).alias("won_amount"),
    )
    phase = F.col("pipeline_phase")
    phase_rank = F.when(phase == PHASE_ORDER[0], 1).when(phase == PHASE_ORDER[1], 2) \
        .when(phase == PHASE_ORDER[2], 3).otherwise(4)
    return agg.orderBy(phase_rank, F.col("total_amount").desc_nulls_last())


def lead_funnel(fct_lead: DataFrame) -> DataFrame:
    """Leads per source and industry: counts, conversion rate and mean days to convert."""
    agg = fct_lead.groupBy("lead_source", "industry").agg(
        F.count(F.lit(1)).alias("total_leads"),
        count_if(F.col("is_converted")).alias("converted_leads"),
        count_if(F.col("is_hot_lead")).alias("hot_leads"),
        mean_of("days_to_convert").alias("avg_days_to_convert"),
    )
    agg = agg.withColumn("conversion_rate_pct", pct("converted_leads", "total_leads"))
    return agg.select("lead_source", "industry", "total_leads", "converted_leads", "hot_leads",
                      "conversion_rate_pct", "avg_days_to_convert").orderBy(F.col("total_leads").desc())


def sales_performance(fct_opportunity: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Per account and billing country: open pipeline, won revenue, win rate and size bands.

    Deals are aggregated per account first (partial aggregation absorbs a hot
    account before any shuffle), and only the per-account line meets the
    account dimension.  A dimension that repeats an account id still gives the
    same result as joining every deal: each (account, country) line is
    weighted by how many dimension rows carry it.
    """
    amount, closed, won = F.col("amount"), F.col("is_closed"), F.col("is_won")
    band = F.col("deal_size_category")
    per_account = fct_opportunity.groupBy("account_id").agg(
        F.sum(F.when(closed == F.lit(False), amount)).alias("_open"),
        F.sum(F.when(won, amount)).alias("_won"),
        count_if(closed).alias("_closed"),
        count_if(won & closed).alias("_won_n"),
        count_if(band == "Small").alias("_small"),
        count_if(band == "Medium").alias("_medium"),
        count_if(band == "Large").alias("_large"),
        count_if(band == "Unknown").alias("_unknown"),
    )
    countries = dim_account.groupBy(F.col("account_id").alias("_a_id"), "billing_country").agg(
        F.count(F.lit(1)).alias("_copies"))
    df = per_account.join(countries, per_account.account_id == countries._a_id, "left")
    m = F.coalesce(F.col("_copies"), F.lit(1)).cast("bigint")
    closed_n, won_n = F.col("_closed") * m, F.col("_won_n") * m
    return df.select(
        "account_id", "billing_country",
        (F.col("_open") * m).cast("decimal(28,2)").alias("open_pipeline_amount"),
        (F.col("_won") * m).cast("decimal(28,2)").alias("won_amount"),
        closed_n.cast("bigint").alias("closed_count"),
        won_n.cast("bigint").alias("won_count"),
        pct(won_n, closed_n).alias("win_rate_pct"),
        *[(F.col(f"_{b}") * m).cast("bigint").alias(f"{b}_deals")
          for b in ("small", "medium", "large", "unknown")],
    )


def week_start_monday(ts: Column) -> Column:
    """The Monday on or before the timestamp's date."""
    d = F.to_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def support_operations(fct_case: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Per creation week and owner: load, resolution time, SLA compliance, escalations."""
    sla = F.col("resolved_within_sla")
    agg = fct_case.groupBy(week_start_monday(F.col("created_at")).alias("week_start"),
                           "owner_id").agg(
        F.count(F.lit(1)).alias("case_count"),
        count_if(F.col("is_closed")).alias("closed_count"),
        mean_of("hours_to_resolve").alias("avg_hours_to_resolve"),
        count_if(sla).alias("_sla_met"),
        F.count(sla).alias("_sla_known"),
        count_if(F.col("is_escalated")).alias("_escalated"),
    )
    names = dim_user.select(F.col("user_id").alias("_u_id"), F.col("full_name").alias("owner_full_name"))
    df = agg.join(names, agg.owner_id == names._u_id, "left")
    return df.select("week_start", "owner_id", "owner_full_name", "case_count", "closed_count",
                     "avg_hours_to_resolve",
                     pct("_sla_met", "_sla_known").alias("sla_compliance_pct"),
                     pct("_escalated", "case_count").alias("escalation_rate_pct"))


def account_360(dim_account: DataFrame, contact: DataFrame, fct_opportunity: DataFrame,
                fct_case: DataFrame) -> DataFrame:
    """One row per account: contacts, deals, open pipeline, won revenue and case load.

    Each fact is aggregated per account first, so the joins are one-to-one.
    """
    contacts = contact.groupBy(F.col("accountid").alias("_c_acc")).agg(
        F.count(F.lit(1)).alias("contact_count"))
    amount = F.col("amount")
    deals = fct_opportunity.groupBy(F.col("account_id").alias("_o_acc")).agg(
        F.count(F.lit(1)).alias("opportunity_count"),
        _money_sum(F.when(F.col("is_closed") == F.lit(False), amount)).alias("open_pipeline_amount"),
        _money_sum(F.when(F.col("is_won"), amount)).alias("won_amount"),
    )
    cases = fct_case.groupBy(F.col("account_id").alias("_k_acc")).agg(
        F.count(F.lit(1)).alias("case_count"),
        count_if(F.col("is_closed") == F.lit(False)).alias("open_case_count"),
        F.max("created_at").alias("last_case_created_at"),
    )
    a = dim_account.select("account_id", "account_name", "account_tier")
    df = (a.join(contacts, a.account_id == contacts._c_acc, "left")
          .join(deals, a.account_id == deals._o_acc, "left")
          .join(cases, a.account_id == cases._k_acc, "left"))
    zero = F.lit(0).cast("bigint")
    return df.select(
        "account_id", "account_name", "account_tier",
        F.coalesce("contact_count", zero).alias("contact_count"),
        F.coalesce("opportunity_count", zero).alias("opportunity_count"),
        "open_pipeline_amount", "won_amount",
        F.coalesce("case_count", zero).alias("case_count"),
        F.coalesce("open_case_count", zero).alias("open_case_count"),
        "last_case_created_at",
    )


def lead_conversion_features(fct_lead: DataFrame, *also: str) -> DataFrame:
    """Training rows for lead-conversion prediction, free of label leakage.

    The owner's history counts only what was known before the lead was
    created: leads created strictly earlier, and conversions dated strictly
    before the lead's creation day.  The label is the lead's own outcome.
    Columns named in ``also`` are passed through.
    """
    leads = fct_lead.select("lead_id", "lead_source", "industry", "rating",
                            "number_of_employees", "owner_id", "created_at", "is_converted",
                            "converted_at")
    with_prior = sliced_windows(leads, ["owner_id"], hour_slice(F.col("created_at")), [
        CountBefore("owner_prior_leads", F.col("created_at")),
    ])
    prior_conv = _prior_conversions(leads)
    df = with_prior.join(prior_conv, on="lead_id", how="left")
    return df.select(
        "lead_id", "lead_source", "industry", "rating", "number_of_employees",
        company_size(F.col("number_of_employees")).alias("company_size"), "owner_id",
        "owner_prior_leads",
        F.coalesce("owner_prior_conversions", F.lit(0).cast("bigint")).alias("owner_prior_conversions"),
        F.when(F.col("is_converted"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("label"),
        *also,
    )


def _prior_conversions(leads: DataFrame) -> DataFrame:
    """Per lead: the owner's conversions dated strictly before the lead's creation day.

    Conversions and lead creations are reduced to one row per (owner, day),
    a running total over days gives each day's prior conversions, and the
    leads look their day up.  A hot owner has one row per active day here,
    never one per lead.
    """
    owner_k = F.coalesce(F.col("owner_id"), F.lit(""))
    owner_n = F.col("owner_id").isNull()
    conv = (leads.where(F.col("is_converted") & F.col("converted_at").isNotNull())
            .select(owner_k.alias("_ok"), owner_n.alias("_on"),
                    F.col("converted_at").alias("_day"), F.lit(1).alias("_conv")))
    probes = (leads.where(F.col("created_at").isNotNull())
              .select(owner_k.alias("_ok"), owner_n.alias("_on"),
                      F.to_date("created_at").alias("_day"), F.lit(0).alias("_conv")))
    daily = conv.unionByName(probes).groupBy("_ok", "_on", "_day").agg(F.sum("_conv").alias("_n"))
    w = Window.partitionBy("_ok", "_on").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.withColumn("owner_prior_conversions",
                             F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint"))
    lk = leads.where(F.col("created_at").isNotNull()).select(
        "lead_id", owner_k.alias("_ok"), owner_n.alias("_on"), F.to_date("created_at").alias("_day"))
    return lk.join(daily, on=["_ok", "_on", "_day"], how="inner").select(
        "lead_id", "owner_prior_conversions")


def approx_resolution_quantiles(fct_case: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per priority.

    ``percentile_approx`` keeps a mergeable sketch per group, so the shuffle
    carries sketches, not rows; with ``accuracy`` 10000 the rank error is at
    most 0.01% of the group size.
    """
    h = F.col("hours_to_resolve")
    resolved = fct_case.where(h.isNotNull())
    return resolved.groupBy("priority").agg(
        F.count(h).alias("resolved_cases"),
        F.percentile_approx(h, 0.5, accuracy).cast("bigint").alias("p50_hours"),
        F.percentile_approx(h, 0.9, accuracy).cast("bigint").alias("p90_hours"),
    )


def approx_distinct_companies(lead: DataFrame, log_entries: int = 14) -> DataFrame:
    """Leads and estimated distinct companies per lead source.

    Each source gets one theta sketch of 2^``log_entries`` entries, merged on
    the way: exact up to that many companies, within about 1% beyond.
    """
    # A sketch ignores empty texts, so each name is counted with a letter before it.
    sketch = F.theta_sketch_agg(F.concat(F.lit("c"), "company"), log_entries)
    return lead.groupBy("leadsource").agg(
        F.count(F.lit(1)).alias("leads"),
        F.theta_sketch_estimate(sketch).cast("bigint").alias("distinct_companies"))


def _changes_stage() -> Column:
    """True for log rows that move a deal to another stage or record its first one."""
    return ~F.col("stagename").eqNullSafe(F.col("fromopportunitystagename"))


def stage_transition_matrix(history: DataFrame) -> DataFrame:
    """Deal stage-to-stage transition counts from the change log.

    A change repeated in the log (same id) counts once; one that keeps the
    stage, such as a new amount, is no transition.
    """
    changes = history.where(_changes_stage()).select(
        F.col("fromopportunitystagename").alias("from_stage"),
        F.col("stagename").alias("to_stage"), "opportunity_history_id", "opportunityid",
        "createddate")
    return changes.groupBy("from_stage", "to_stage").agg(
        F.count_distinct("opportunity_history_id").alias("transitions"),
        F.count_distinct("opportunityid").alias("deals"),
        F.min("createddate").alias("first_at"),
        F.max("createddate").alias("last_at"),
    )


def daily_case_backlog(fct_case: DataFrame, until) -> DataFrame:
    """Open support cases at the end of each day, per priority, up to ``until``.

    A case is open from its creation day until its closing day (exclusive);
    a case closed on or before its creation day is never open overnight.
    Each case becomes at most two dated events (+1 opened, -1 closed); the
    events are summed per (priority, day) before any shuffle, and a running
    total over days -- one small window per priority -- gives the backlog.
    Days without events are filled from each event day up to the next one.
    """
    opened = F.to_date("created_at")
    closed = F.when(F.col("is_closed"), F.to_date("closed_at"))
    cases = fct_case.where(F.col("created_at").isNotNull()).select(
        "priority", opened.alias("opened_day"), closed.alias("closed_day"))
    stays_open = F.col("closed_day").isNull() | (F.col("closed_day") > F.col("opened_day"))
    events = cases.select("priority", F.explode(F.array(
        F.struct(F.col("opened_day").alias("day"), F.lit(1).alias("opened"),
                 F.lit(0).alias("closed"),
                 F.when(stays_open, F.lit(1)).otherwise(F.lit(0)).alias("delta")),
        F.when(F.col("closed_day").isNotNull(), F.struct(
            F.col("closed_day").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"),
            F.when(stays_open, F.lit(-1)).otherwise(F.lit(0)).alias("delta"))),
    )).alias("e")).where(F.col("e").isNotNull()).select("priority", "e.*")
    last_day = F.lit(until.date() if hasattr(until, "date") else until)
    daily = events.where(F.col("day") <= last_day).groupBy("priority", "day").agg(
        F.sum("opened").cast("bigint").alias("opened_cases"),
        F.sum("closed").cast("bigint").alias("closed_cases"),
        F.sum("delta").cast("bigint").alias("delta"))
    by_day = Window.partitionBy("priority").orderBy("day")
    running = daily.select(
        "priority", "day", "opened_cases", "closed_cases",
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("open_cases"),
        F.date_sub(F.coalesce(F.lead("day").over(by_day), F.date_add(last_day, 1)), 1).alias("_until"))
    # A day without events repeats the backlog of the last day that had some.
    event_day, zero = F.col("day"), F.lit(0).cast("bigint")
    return running.select("*", F.explode(F.sequence("day", "_until")).alias("_day")).select(
        F.col("_day").alias("day"), "priority",
        F.when(F.col("_day") == event_day, F.col("opened_cases")).otherwise(zero).alias("opened_cases"),
        F.when(F.col("_day") == event_day, F.col("closed_cases")).otherwise(zero).alias("closed_cases"),
        "open_cases")


def stage_velocity(history: DataFrame) -> DataFrame:
    """How long deals stay in each stage, from consecutive changes of the same deal.

    Each change of stage ends the one entered by the deal's previous change
    (by creation time, then id); the time between the two is the stay.
    Changes that keep the stage do not end it.  A
    change repeated in the log counts once.  Per stage: number of exits and
    mean, shortest and longest stay in hours.  The previous change is found
    with the sliced window, so one very long-lived deal never lands in one
    task.
    """
    log = history.where(_changes_stage()).dropDuplicates(["opportunity_history_id"]).select(
        "opportunity_history_id", "opportunityid", "stagename", "createddate")
    created, hid = F.col("createddate"), F.col("opportunity_history_id")
    with_prev = sliced_windows(log, ["opportunityid"], hour_slice(created), [
        Lag("_prev_stage", F.col("stagename"), created, hid),
        Lag("_prev_at", created, created, hid),
    ], stats_source=log)
    micros = micros_between(created, "_prev_at")
    stays = with_prev.where(F.col("_prev_at").isNotNull() & created.isNotNull()).select(
        F.col("_prev_stage").alias("stage"), micros.alias("_us"))
    hour = F.lit(3_600_000_000.0)
    return stays.groupBy("stage").agg(
        F.count(F.lit(1)).alias("exits"),
        (F.sum("_us").cast("double") / F.count(F.lit(1)) / hour).alias("avg_hours_in_stage"),
        (F.min("_us") / hour).alias("min_hours_in_stage"),
        (F.max("_us") / hour).alias("max_hours_in_stage"),
    )


def campaign_attribution(fct_opportunity: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Deals and won revenue per campaign counted from the deal fact, beside the
    campaign's own stored counters, to audit those counters.

    Deals are aggregated per campaign before meeting the campaign dimension;
    deals whose campaign is unknown are not counted.
    """
    amount, won = F.col("amount"), F.col("is_won")
    counted = fct_opportunity.where(F.col("campaign_id").isNotNull()).groupBy(
        F.col("campaign_id").alias("_c_id")).agg(
        F.count(F.lit(1)).alias("counted_deals"),
        count_if(won).alias("counted_won_deals"),
        _money_sum(F.when(won, amount)).alias("counted_won_amount"),
        _money_sum(F.when(F.col("is_closed") == F.lit(False), amount)).alias("counted_open_pipeline"),
    )
    c = dim_campaign.select("campaign_id", "campaign_name", "number_of_opportunities",
                            "number_of_won_opportunities", "amount_won_opportunities")
    df = c.join(counted, c.campaign_id == counted._c_id, "left")
    zero = F.lit(0).cast("bigint")
    counted_won = F.coalesce("counted_won_amount", F.lit(0).cast("decimal(28,2)"))
    return df.select(
        "campaign_id", "campaign_name",
        F.coalesce("counted_deals", zero).alias("counted_deals"),
        F.coalesce("counted_won_deals", zero).alias("counted_won_deals"),
        counted_won.alias("counted_won_amount"), "counted_open_pipeline",
        F.col("number_of_opportunities").alias("stored_opportunities"),
        F.col("number_of_won_opportunities").alias("stored_won_opportunities"),
        F.col("amount_won_opportunities").alias("stored_won_amount"),
        (F.col("amount_won_opportunities") - counted_won).cast("decimal(28,2)")
        .alias("won_amount_gap"),
    )


def owner_scorecard(fct_opportunity: DataFrame, fct_lead: DataFrame, fct_case: DataFrame,
                    dim_user: DataFrame) -> DataFrame:
    """Per owner and quarter: deals won and lost, won revenue, open pipeline, leads
    created and converted, cases created and closed.

    Deals count in their fiscal quarter, leads and cases in the quarter they
    were created.  Each fact is aggregated per (owner, year, quarter) on its
    own, the three results are stacked and summed again -- no outer joins --
    and only then meet the user dimension for the owner's name.
    """
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("decimal(28,2)")
    amount, won, closed = F.col("amount"), F.col("is_won"), F.col("is_closed")
    deals = fct_opportunity.groupBy(
        "owner_id", F.col("fiscal_year").alias("year"), F.col("fiscal_quarter").alias("quarter")).agg(
        count_if(won).alias("won_deals"),
        count_if(closed & ~F.coalesce(won, F.lit(False))).alias("lost_deals"),
        _money_sum(F.when(won, amount)).alias("won_amount"),
        _money_sum(F.when(closed == F.lit(False), amount)).alias("open_pipeline_amount"),
    ).withColumns({"leads_created": zero, "leads_converted": zero, "cases_created": zero,
                   "cases_closed": zero})
    created_q = [F.year("created_at").cast("bigint").alias("year"),
                 F.quarter("created_at").cast("bigint").alias("quarter")]
    leads = fct_lead.groupBy("owner_id", *created_q).agg(
        F.count(F.lit(1)).alias("leads_created"),
        count_if(F.col("is_converted")).alias("leads_converted"),
    ).withColumns({"won_deals": zero, "lost_deals": zero, "won_amount": none,
                   "open_pipeline_amount": none, "cases_created": zero, "cases_closed": zero})
    cases = fct_case.groupBy("owner_id", *created_q).agg(
        F.count(F.lit(1)).alias("cases_created"),
        count_if(F.col("is_closed")).alias("cases_closed"),
    ).withColumns({"won_deals": zero, "lost_deals": zero, "won_amount": none,
                   "open_pipeline_amount": none, "leads_created": zero, "leads_converted": zero})
    stacked = deals.unionByName(leads).unionByName(cases)
    card = stacked.groupBy("owner_id", "year", "quarter").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in (
            "won_deals", "lost_deals", "leads_created", "leads_converted", "cases_created",
            "cases_closed")],
        F.sum("won_amount").cast("decimal(28,2)").alias("won_amount"),
        F.sum("open_pipeline_amount").cast("decimal(28,2)").alias("open_pipeline_amount"),
    )
    names = dim_user.select(F.col("user_id").alias("_u_id"), F.col("full_name").alias("owner_full_name"))
    df = card.join(names, card.owner_id == names._u_id, "left")
    return df.select("owner_id", "owner_full_name", "year", "quarter", "won_deals", "lost_deals",
                     "won_amount", "open_pipeline_amount", "leads_created", "leads_converted",
                     "cases_created", "cases_closed")


def rep_activity_trend(fct_opportunity: DataFrame, fct_lead: DataFrame, fct_case: DataFrame,
                       dim_user: DataFrame, until: _dt.date) -> DataFrame:
    """Weekly deals, leads and cases created per owner, with the change from the
    owner's previous calendar week (0 when that week had no activity).

    The week after each active one is listed too, up to ``until``, so a fall
    to zero shows.

    Each fact is counted per (owner, week) on its own and the counts are
    stacked and summed, so the window over an owner sees one row per week.
    """
    zero = F.lit(0).cast("bigint")
    names = ("deals_created", "leads_created", "cases_created")

    def weekly(df: DataFrame, name: str) -> DataFrame:
        counts = df.groupBy("owner_id", week_start_monday(F.col("created_at")).alias("week_start")) \
            .agg(F.count(F.lit(1)).alias(name))
        return counts.withColumns({n: zero for n in names if n != name})

    stacked = (weekly(fct_opportunity, "deals_created")
               .unionByName(weekly(fct_lead, "leads_created"))
               .unionByName(weekly(fct_case, "cases_created")))
    # Each active week also adds an empty row for the week after it.
    weeks = F.array(F.struct("week_start", *names), F.struct(F.date_add("week_start", 7).alias("week_start"), *[zero.alias(n) for n in names]))
    active = F.col("week_start")
    stacked = stacked.select("owner_id", active.alias("_active"), F.explode(weeks).alias("_w")).select("owner_id", "_active", "_w.*").where(
        active.eqNullSafe(F.col("_active")) | (active <= F.lit(until))).drop("_active")
    week = stacked.groupBy("owner_id", "week_start").agg(
        *[F.sum(n).cast("bigint").alias(n) for n in names])
    week = week.withColumn("total_activity",
                           F.col("deals_created") + F.col("leads_created") + F.col("cases_created"))
    by_week = Window.partitionBy("owner_id").orderBy("week_start")
    df = week.withColumn("prev_week_activity", F.when(
        F.lag("week_start").over(by_week) == F.date_sub("week_start", 7),
        F.lag("total_activity").over(by_week)))
    users = dim_user.select(F.col("user_id").alias("_u_id"), F.col("full_name").alias("owner_full_name"))
    df = df.join(users, df.owner_id == users._u_id, "left")
    prev_total = F.coalesce(F.col("prev_week_activity"), zero)
    return df.select("owner_id", "owner_full_name", "week_start", *names, "total_activity",
                     prev_total.alias("prev_week_activity"),
                     (F.col("total_activity") - prev_total).alias("activity_change"))


def lead_source_revenue(lead: DataFrame, opp: DataFrame) -> DataFrame:
    """Per creation month and source of leads: conversions, their deals and won revenue.

    A deal named by several leads counts for the earliest of them only.
    """
    group = [F.trunc("createddate", "month").alias("created_month"), F.col("leadsource").alias("lead_source")]
    counts = lead.groupBy(*group).agg(
        F.count(F.lit(1)).alias("leads"), count_if(F.col("isconverted")).alias("converted_leads"))
    first = lead.where("convertedopportunityid is not null").groupBy("convertedopportunityid").agg(
        F.min(F.struct("createddate", "lead_id", "leadsource")).alias("l")).select("convertedopportunityid", "l.*")
    won = F.col("iswon")
    deals = first.join(opp.select("opportunity_id", "iswon", "amount"), F.col("convertedopportunityid") == F.col("opportunity_id")).groupBy(
        *group).agg(F.count(F.lit(1)).alias("deals"), count_if(won).alias("won_deals"), F.sum(F.when(won, F.col("amount"))).alias("won_amount"))
    return counts.unionByName(deals, allowMissingColumns=True).groupBy("created_month", "lead_source").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("leads", "converted_leads", "deals", "won_deals")],
        F.coalesce(F.sum("won_amount"), F.lit(0)).cast("decimal(28,2)").alias("won_amount"))


def repeat_purchase_cohorts(opportunity: DataFrame) -> DataFrame:
    """How many accounts of each first-purchase quarter buy again in later quarters, and for how much.

    Purchases are first reduced to one line for each account and quarter, so an
    account with very many deals is one short list.
    """
    quarter = F.to_date(F.date_trunc("quarter", F.col("closedate"))).alias("purchase_quarter")
    bought = opportunity.where(F.col("iswon") & F.col("accountid").isNotNull()).groupBy("accountid", quarter).agg(
        F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    first = bought.groupBy("accountid").agg(F.min("purchase_quarter").alias("cohort_quarter"))
    sizes = first.groupBy("cohort_quarter").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    lines = bought.join(first, "accountid").groupBy("cohort_quarter", "purchase_quarter").agg(
        F.count(F.lit(1)).alias("buying_accounts"), F.sum("amount").cast("decimal(28,2)").alias("won_amount"))
    number = lambda day: F.year(day) * 4 + F.quarter(day)
    return lines.join(sizes, "cohort_quarter").select(
        "cohort_quarter", "purchase_quarter", (number("purchase_quarter") - number("cohort_quarter")).cast("bigint").alias("quarters_since"),
        "cohort_accounts", "buying_accounts", "won_amount")
