"""What past records say about open ones: time to an outcome, chances per stage, unusual days."""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import day_diff, micros_between

WON, LOST = "Closed Won", "Closed Lost"


def time_to_outcome(lead: DataFrame, opportunity: DataFrame, as_of: _dt.date) -> DataFrame:
    """Share of leads and deals per source that still have no outcome after so many days.

    A record without an outcome counts as open up to its age at ``as_of`` and
    leaves the comparison after that, so young records neither lower nor raise
    the share (the Kaplan-Meier estimate).  Outcomes after ``as_of`` have not
    happened yet.  A record marked as converted or closed without a date says
    nothing about time and is left out.  Rows are first reduced to one line for
    each source and day count; only those lines are put in order.
    """
    now = F.lit(as_of)

    def records(df: DataFrame, kind: str, done: str, on: str) -> DataFrame:
        done_flag = F.coalesce(F.col(done), F.lit(False))
        happened = done_flag & (F.col(on) <= now)
        return df.where(~done_flag | F.col(on).isNotNull()).select(
            F.lit(kind).alias("record_kind"), F.col("leadsource").alias("lead_source"),
            F.greatest(F.lit(0), day_diff(F.when(happened, F.col(on)).otherwise(now), "createddate")).alias("duration_days"),
            happened.cast("bigint").alias("outcome"))

    both = records(lead, "lead", "isconverted", "converteddate").unionByName(
        records(opportunity, "deal", "isclosed", "closedate"))
    group = Window.partitionBy("record_kind", "lead_source")
    lines = both.groupBy("record_kind", "lead_source", "duration_days").agg(
        F.count(F.lit(1)).alias("records"), F.sum("outcome").alias("outcomes"))
    at_risk = lines.withColumn("at_risk", F.sum("records").over(group.orderBy(F.desc("duration_days"))))
    stays = F.product(1 - F.col("outcomes") / F.col("at_risk")).over(
        group.orderBy("duration_days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.where("outcomes > 0").withColumn("open_share", stays).select(
        "record_kind", "lead_source", "duration_days", "at_risk", "outcomes", "open_share")


def stage_visits(history: DataFrame) -> DataFrame:
    """``stagename, next_stage, visits, hours``: how often deals moved on from a stage, and after how long in all.

    Each change counts once; changes in a row with the same stage are one visit.
    ``next_stage`` is NULL for visits that have not ended.
    """
    log = history.select(F.col("opportunity_history_id").alias("id"), "opportunityid", "createddate", "stagename").dropDuplicates(["id"])
    deal = Window.partitionBy("opportunityid").orderBy("createddate", "id")
    starts = log.withColumn("before", F.lag("stagename").over(deal)).where(~F.col("stagename").eqNullSafe(F.col("before")))
    stay = micros_between(F.lead("createddate").over(deal), "createddate")
    moves = starts.select("stagename", F.lead("stagename").over(deal).alias("next_stage"), stay.alias("stay"))
    return moves.groupBy("stagename", "next_stage").agg(
        F.count(F.lit(1)).alias("visits"), (F.sum(F.col("stay").cast("double")) / 3.6e9).alias("hours"))


def stage_outlook(history: DataFrame) -> DataFrame:
    """Chance to win and expected hours left from entering each stage, as an absorbing Markov chain.

    Only the number of moves between stages comes to the driver, at most one
    line for two stage names.  A stage that never led to a closed deal, not even
    through others, is a dead end: it has no visits and no outlook, and moves
    into it are left out.
    """
    spark = history.sparkSession
    moves = stage_visits(history).collect()
    final = {WON, LOST}
    names = sorted({r["stagename"] for r in moves} - final)
    onward = [r for r in moves if r["next_stage"] is not None and r["stagename"] not in final]
    leads_on, grown = set(final), True
    while grown:
        more = {r["stagename"] for r in onward if r["next_stage"] in leads_on} - leads_on
        leads_on, grown = leads_on | more, bool(more)
    live = [n for n in names if n in leads_on]
    place = {n: i for i, n in enumerate([*live, WON, LOST])}
    times, hours = np.zeros((len(live), len(live) + 2)), np.zeros(len(live))
    for r in onward:
        if r["next_stage"] in leads_on:
            times[place[r["stagename"]], place[r["next_stage"]]] += r["visits"]
            hours[place[r["stagename"]]] += r["hours"]
    visits = times.sum(1)
    share = times / visits[:, None]
    stay = np.eye(len(live)) - share[:, :len(live)]
    chance, left = np.linalg.solve(stay, np.column_stack([share[:, -2], hours / visits])).T if live else ([], [])
    rows = [(n, int(visits[i]), float(chance[i]), float(left[i])) for i, n in enumerate(live)]
    rows += [(n, 0, None, None) for n in names if n not in leads_on]
    return spark.createDataFrame(rows, "stagename string, visits bigint, win_probability double, hours_left double")


def _median(values: Column) -> Column:
    """Median of a sorted array of numbers, NULL for an empty one."""
    n = F.size(values)
    at = lambda i: F.get(values, i.cast("int"))
    return (at(F.floor((n - 1) / 2)) + at(F.floor(n / 2))) / 2.0


def unusual_days(records: dict[str, DataFrame], weeks: int = 12, spreads: int = 5, least: int = 5) -> DataFrame:
    """Days on which far more or fewer records were created than on the same weekday around them.

    ``records`` gives tables with ``createddate`` by kind.  A day is compared
    with the median of the same weekday up to ``weeks`` weeks before and after.
    It is unusual if it differs by more than ``spreads`` median distances and by
    more than ``least`` records.  Medians ignore single extreme days, holidays
    among them.  Days without records count as 0.
    """
    made = None
    for kind, df in records.items():
        part = df.select(F.lit(kind).alias("record_kind"), F.to_date("createddate").alias("day")).where("day is not null")
        made = part if made is None else made.unionByName(part)
    counts = made.groupBy("record_kind", "day").agg(F.count(F.lit(1)).alias("created"))
    days = counts.groupBy("record_kind").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    full = days.join(counts, ["record_kind", "day"], "left").withColumn("created", F.coalesce("created", F.lit(0)).cast("bigint"))
    # Every day is there, so the rows around a day in its weekday's order are the weeks around it.
    weekday = Window.partitionBy("record_kind", F.dayofweek("day")).orderBy("day")
    around = F.concat(F.collect_list("created").over(weekday.rowsBetween(-weeks, -1)), F.collect_list("created").over(weekday.rowsBetween(1, weeks)))
    compared = full.withColumn("around", F.sort_array(around)).withColumn("expected", _median(F.col("around")))
    distances = F.sort_array(F.transform("around", lambda n: F.abs(n - F.col("expected"))))
    off = F.abs(F.col("created") - F.col("expected"))
    return compared.withColumn("spread", _median(distances)).select(
        "record_kind", "day", "created", "expected", "spread",
        F.coalesce((off > spreads * F.col("spread")) & (off > least), F.lit(False)).alias("is_unusual"))
