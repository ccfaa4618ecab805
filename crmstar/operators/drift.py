"""Drift of column values between loads, from small stored summaries.

Each monthly load of a table is summed up once: how many rows and nulls, about
how many different values, and a thousand points at equal distances of rank.
Two sets of points tell how far two distributions are apart, and points of many
loads with their weights stand for all of them.  So a new load is compared with
all earlier ones without reading their rows again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that are watched, by table.
WATCHED = {
    "crm_opportunity": ["amount", "probability", "totalopportunityquantity"],
    "crm_lead": ["annualrevenue", "numberofemployees"],
    "crm_account": ["annualrevenue", "numberofemployees"],
}
POINTS = 1000
_SUMMARY = ["table_name", "column_name", "load_month", "row_count", "null_count", "distinct_count", "median_value", "points"]


def summarize_loads(rows: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One summary for each column and month of ``systemmodstamp``.

    NaN counts as null.  Distinct values are exact up to 16,384 and within about 1% beyond;
    ``points`` are the values at ranks (i + 0.5) / 1000, within 0.01% of the rank.
    """
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    month = F.to_date(F.trunc(F.to_date("systemmodstamp"), "month")).alias("load_month")
    narrow = rows.select(month, *[number(c).alias(c) for c in columns])
    summed = narrow.groupBy("load_month").agg(F.count(F.lit(1)).alias("row_count"), *[F.struct(
        F.lit(c).alias("column_name"), F.count(c).alias("n"), F.theta_sketch_estimate(F.theta_sketch_agg(c, 14)).alias("distinct_count"),
        F.percentile_approx(c, 0.5, 10_000).alias("median_value"), F.percentile_approx(c, ranks, 10_000).alias("points")).alias(c) for c in columns])
    each = summed.select("load_month", "row_count", F.explode(F.array(*columns)).alias("s"))
    return each.select(F.lit(table).alias("table_name"), "s.column_name", "load_month", "row_count", (F.col("row_count") - F.col("s.n")).alias("null_count"),
                       F.when(F.col("s.n") > 0, F.col("s.distinct_count")).otherwise(0).cast("bigint").alias("distinct_count"), "s.median_value", "s.points")


def greatest_gap(points: np.ndarray, earlier: np.ndarray, weights: np.ndarray) -> float:
    """Greatest difference between the shares of values up to any number in one load and in earlier ones.

    ``earlier`` is sorted.  The load's share changes at its points only, so the
    difference is greatest at one of them or just before it.
    """
    total = np.append(0, np.cumsum(weights))
    gaps = [np.searchsorted(points, points, side) / len(points) - total[np.searchsorted(earlier, points, side)] / total[-1] for side in ("left", "right")]
    return float(np.abs(gaps).max())


def _shifts(summaries: pd.DataFrame) -> pd.DataFrame:
    """Adds ``shift`` to the summaries of one column."""
    summaries = summaries.sort_values("load_month", ignore_index=True)
    earlier, weights, shifts = np.zeros(0), np.zeros(0), []
    for points, n in zip(summaries["points"], summaries["row_count"] - summaries["null_count"]):
        if not n:
            shifts.append(None)
            continue
        points = np.sort(points)
        shifts.append(greatest_gap(points, earlier, weights) if len(earlier) else None)
        order = np.argsort(both := np.append(earlier, points), kind="stable")
        earlier, weights = both[order], np.append(weights, np.full(len(points), n / len(points)))[order]
    return summaries.drop(columns="points").assign(shift=pd.Series(shifts, dtype="float64"))


def column_drift(summaries: DataFrame) -> DataFrame:
    """Every load's counts and median, and how far its values are from all earlier loads together.

    ``shift`` is between 0 and 1, and NULL if either side has no values.  A
    column has one summary a month, so a column's summaries fit one task.
    """
    return summaries.select(_SUMMARY).groupBy("table_name", "column_name").applyInPandas(
        _shifts, "table_name string, column_name string, load_month date, row_count bigint, null_count bigint, distinct_count bigint, median_value double, shift double")
