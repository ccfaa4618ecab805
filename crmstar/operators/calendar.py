"""Calendar dimension: one row per day with week, month, quarter and year attributes,
and how many deals, leads and cases were created that day.

The day spine is generated by Spark (``range`` over day numbers), so it is
built in parallel rather than on the driver.  Weeks come in two flavours:
Sunday-based (``week_*``) and ISO Monday-based (``iso_week_*``).  No fiscal
calendar is configured, so fiscal periods equal calendar periods.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = _dt.date(2018, 1, 1)
CALENDAR_END = _dt.date(2030, 12, 31)


def _sunday_week_start(d):
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return F.date_sub(d, F.dayofweek(d) - 1)


def _iso_week_start(d):
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START,
             end: _dt.date = CALENDAR_END, end_inclusive: bool = True) -> DataFrame:
    """One row per day from ``start`` to ``end`` (inclusive unless told otherwise)."""
    n_days = (end - start).days + (1 if end_inclusive else 0)
    d = F.col("date_day")
    days = spark.range(0, n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    py = F.add_months(d, -12)
    week_start = _sunday_week_start(d)
    iso_start = _iso_week_start(d)
    py_week_start = _sunday_week_start(py)
    py_iso_start = _iso_week_start(py)
    month_start = F.trunc(d, "month")
    quarter_start = F.trunc(d, "quarter")
    year_start = F.trunc(d, "year")
    return days.select(
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        py.alias("prior_year_date_day"),
        F.date_sub(d, 364).alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (((F.dayofweek(d) + 5) % 7) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        py_week_start.alias("prior_year_week_start_date"),
        F.date_add(py_week_start, 6).alias("prior_year_week_end_date"),
        # Sunday-based week number: weeks that start on or before the day, within its year.
        ((F.dayofyear(d) + F.dayofweek(year_start) - 2) / 7 + 1).cast("int").alias("week_of_year"),
        iso_start.alias("iso_week_start_date"),
        F.date_add(iso_start, 6).alias("iso_week_end_date"),
        py_iso_start.alias("prior_year_iso_week_start_date"),
        F.date_add(py_iso_start, 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        F.weekofyear(py).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        month_start.alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(py, "month").alias("prior_year_month_start_date"),
        F.last_day(py).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        quarter_start.alias("quarter_start_date"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        year_start.alias("year_start_date"),
        F.date_sub(F.add_months(year_start, 12), 1).alias("year_end_date"),
        F.month(d).alias("fiscal_month_of_year"),
        F.quarter(d).alias("fiscal_quarter_of_year"),
        F.year(d).alias("fiscal_year_number"),
    )


def with_daily_activity(calendar: DataFrame, opportunity: DataFrame, lead: DataFrame,
                        case: DataFrame) -> DataFrame:
    """Add how many deals, leads and cases were created on each calendar day.

    Each entity is reduced to one count per creation day (partial aggregation,
    so a busy day costs one row per task), and the three small results are
    joined to the calendar; days without activity get 0.
    """
    def per_day(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("createddate").isNotNull())
                .groupBy(F.to_date("createddate").alias(f"_{name}_day"))
                .agg(F.count(F.lit(1)).alias(name)))

    out = calendar
    for df, name in ((opportunity, "deals_created"), (lead, "leads_created"),
                     (case, "cases_created")):
        counts = per_day(df, name)
        out = out.join(counts, out.date_day == counts[f"_{name}_day"], "left").drop(f"_{name}_day")
    zero = F.lit(0).cast("bigint")
    return out.withColumns({n: F.coalesce(F.col(n), zero)
                            for n in ("deals_created", "leads_created", "cases_created")})
