"""Reports over the deal change log: amounts and forecasts over time, late changes.

Each change is compared with the deal's previous one through the sliced
window, so a deal with very many changes is spread over tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_of_ts
from .facts import FINAL_STAGES
from .windows import Lag, RunningSum, hour_slice, sliced_windows

WON, LOST = FINAL_STAGES


def _money(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")


def _with_previous(history: DataFrame, until: _dt.datetime, *fields: str) -> DataFrame:
    """Changes made before ``until``, each id once, with ``fields`` and, in ``prev``, those of the
    deal's previous change (by creation time, then id)."""
    log = history.where(F.col("createddate") < as_of_ts(until)).dropDuplicates(
        ["opportunity_history_id"]).select("opportunity_history_id", "opportunityid", "createddate", *fields)
    created, hid = F.col("createddate"), F.col("opportunity_history_id")
    return sliced_windows(log, ["opportunityid"], hour_slice(created), [
        Lag("prev", F.struct("createddate", *fields), created, hid)], stats_source=log)


def deal_waterfall(history: DataFrame, until: _dt.datetime) -> DataFrame:
    """How the open amount moved in each month: new, reopened, changed, won and lost deals.

    A deal is open while its last change names no final stage.  Months without
    changes are listed with the amount carried over, up to the last month that
    began before ``until``.
    """
    amount, before = F.coalesce("amount", F.lit(0)), F.coalesce("prev.amount", F.lit(0))
    first = F.col("prev").isNull()
    opened = ~F.coalesce(F.col("stagename").isin(FINAL_STAGES), F.lit(False))
    was_open = ~first & ~F.coalesce(F.col("prev.stagename").isin(FINAL_STAGES), F.lit(False))
    monthly = _with_previous(history, until, "stagename", "amount").groupBy(
        F.trunc("createddate", "month").alias("month")).agg(
        _money(F.when(first & opened, amount)).alias("created_amount"),
        _money(F.when(~first & ~was_open & opened, amount)).alias("reopened_amount"),
        _money(F.when(was_open & opened, amount - before)).alias("changed_amount"),
        _money(F.when(was_open & (F.col("stagename") == WON), before)).alias("won_amount"),
        _money(F.when(was_open & (F.col("stagename") == LOST), before)).alias("lost_amount"))
    moves = ["created_amount", "reopened_amount", "changed_amount", "won_amount", "lost_amount"]
    net = F.expr("created_amount + reopened_amount + changed_amount - won_amount - lost_amount")
    # One row per month with changes is left, so one window over all of them is small.
    by_month = Window.partitionBy(F.lit(0)).orderBy("month")
    last = F.trunc(F.lit((until - _dt.timedelta(microseconds=1)).date()), "month")
    running = monthly.select(
        "*", F.sum(net).over(by_month).cast("decimal(28,2)").alias("closing_amount"), net.alias("_net"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("_until"))
    listed = running.select("*", F.explode(F.expr("sequence(month, _until, interval 1 month)")).alias("month_start"))
    active, none = F.col("month_start") == F.col("month"), F.lit(0).cast("decimal(28,2)")
    return listed.select(
        "month_start",
        (F.col("closing_amount") - F.when(active, F.col("_net")).otherwise(none)).cast("decimal(28,2)").alias("opening_amount"),
        *[F.when(active, F.col(m)).otherwise(none).alias(m) for m in moves], "closing_amount")


# Forecast categories with a total of their own.
FORECAST_COLUMNS = {"Pipeline": "pipeline_amount", "Best Case": "best_case_amount",
                    "Commit": "commit_amount", "Closed": "closed_amount"}


def forecast_accuracy(history: DataFrame, opp: DataFrame, until: _dt.datetime) -> DataFrame:
    """Per deal owner and quarter: forecast at the quarter's start against amounts won by its end.

    A deal's state at a moment is its last change before it, and counts for
    the quarter that its close date then named.  So each state belongs to one
    quarter only, and no deal is repeated for every quarter.
    """
    fields = ["stagename", "amount", "closedate", "forecastcategory"]
    changes = _with_previous(history, until, *fields)
    ended = changes.where("prev is not null").select("opportunityid", "prev.*", F.col("createddate").alias("_next"))
    current = changes.groupBy("opportunityid").agg(
        F.max(F.struct("createddate", "opportunity_history_id", *fields)).alias("s")).select(
        "opportunityid", "s.createddate", *[f"s.{f}" for f in fields], F.lit(None).cast("timestamp_ntz").alias("_next"))
    start = F.trunc("closedate", "quarter")
    states = ended.unionByName(current).withColumn("quarter_start", start).where(
        F.add_months("quarter_start", 3) <= F.lit(until.date()))

    def holds(moment: Column) -> Column:
        at = moment.cast("timestamp_ntz")
        return (F.col("createddate") < at) & (F.col("_next").isNull() | (F.col("_next") >= at))

    states = states.select("*", holds(F.col("quarter_start")).alias("_opening"),
                           holds(F.add_months("quarter_start", 3)).alias("_closing")).where("_opening or _closing")
    owners = opp.select("opportunity_id", F.col("ownerid").alias("owner_id"))
    category, opening = F.col("forecastcategory"), F.col("_opening")
    known = F.coalesce(category.isin(list(FORECAST_COLUMNS)), F.lit(False))
    return states.join(owners, states.opportunityid == owners.opportunity_id, "left").groupBy(
        "owner_id", "quarter_start").agg(
        *[_money(F.when(opening & (category == c), F.col("amount"))).alias(name) for c, name in FORECAST_COLUMNS.items()],
        _money(F.when(opening & ~known, F.col("amount"))).alias("other_amount"),
        _money(F.when(F.col("_closing") & (F.col("stagename") == WON), F.col("amount"))).alias("won_amount"))


def missed_stage_changes(history: DataFrame) -> DataFrame:
    """Changes that nightly incremental loads never store, since newer ones were loaded before.

    A change arrives on the day of its load stamp.  That night's load takes
    only changes made after the newest one that earlier nights have stored.
    That mark is the newest change that arrived on any earlier day, so it needs
    one row per day, not a replay of the loads.
    """
    day = F.to_date("systemmodstamp")
    earlier = Window.partitionBy(F.lit(0)).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = history.groupBy(day.alias("_day")).agg(F.max("createddate").alias("_newest")).select(
        "_day", F.max("_newest").over(earlier).alias("high_water_at"))
    late = history.join(marks, day == marks._day).where(F.col("createddate") <= F.col("high_water_at"))
    return late.dropDuplicates(["opportunity_history_id"]).select(
        "opportunity_history_id", F.col("opportunityid").alias("opportunity_id"), "stagename",
        F.col("createddate").alias("created_at"), F.col("systemmodstamp").alias("delivered_at"), "high_water_at")


def case_revenue_at_risk(case: DataFrame, opportunity: DataFrame, history: DataFrame) -> DataFrame:
    """Every support case with the account's deals that were open just before it was raised.

    Each recorded change of a deal adds its open amount to the account at that
    moment, and the next change takes it away.  Cases stand in the same line of
    events and read the running sums, so no case is paired with deals.
    """
    log = history.select(F.col("opportunity_history_id").alias("id"), "opportunityid", "createddate", "stagename",
                         F.coalesce("amount", F.lit(0)).alias("amount")).dropDuplicates(["id"])
    ends = F.lead("createddate").over(Window.partitionBy("opportunityid").orderBy("createddate", "id"))
    open_states = log.withColumn("until", ends).where(~F.col("stagename").isin(WON, LOST))
    step = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("deals"), (F.col("amount") * sign).cast("decimal(18,2)").alias("amount"))
    steps = open_states.select("opportunityid", "id", F.explode(F.array(step("createddate", 1), step("until", -1))).alias("s")).where("s.at is not null")
    deals = opportunity.where("accountid is not null").select(F.col("opportunity_id").alias("_deal"), "accountid")
    # At the same moment a case comes first: it sees what was open before.
    events = steps.join(deals, F.col("opportunityid") == F.col("_deal")).select(
        "accountid", "s.at", "s.deals", "s.amount", F.concat(F.lit("1"), "id").alias("tie"), F.lit(None).cast("string").alias("case_id"))
    cases = case.select("accountid", F.col("createddate").alias("at"), F.lit(0).alias("deals"), F.lit(0).cast("decimal(18,2)").alias("amount"),
                        F.concat(F.lit("0"), "case_id").alias("tie"), "case_id")
    line = events.unionByName(cases)
    summed = sliced_windows(line, ["accountid"], hour_slice(F.col("at")), [
        RunningSum("open_deals", F.col("deals"), F.col("at"), F.col("tie")),
        RunningSum("open_amount", F.col("amount"), F.col("at"), F.col("tie"))], stats_source=line)
    return summed.where("case_id is not null").select(
        "case_id", F.col("accountid").alias("account_id"), F.col("at").alias("created_at"),
        F.col("open_deals").cast("bigint").alias("open_deals"), F.col("open_amount").cast("decimal(28,2)").alias("open_amount"))
