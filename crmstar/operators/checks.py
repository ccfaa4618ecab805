"""Data-quality operators.

A check is a query whose rows are the violations; an empty result passes.
The operators here return those rows.  ``fused_failure_counts`` counts the
failures of many row-level checks on one table in a single aggregate, so a
suite of checks reads each table once instead of once per check.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_of_ts, micros_between


# -- single checks: failing rows ---------------------------------------------
def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, one row each: (value, occurrences)."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (the empty string is not NULL)."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct values outside ``values`` with their counts; NULL passes, text is exact."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(values))
            .groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Child key values with no parent row, with how many child rows carry them.

    The child is reduced to one row per key value before the anti join, so a
    hot foreign key costs one row in the join, not millions.
    """
    values = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("_child_key"))
              .agg(F.count(F.lit(1)).alias("occurrences")))
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    orphans = values.join(keys, values._child_key == keys._parent_key, "left_anti")
    return orphans.select(F.col("_child_key").cast("string").alias("value"), "occurrences")


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """The child rows themselves whose non-NULL key has no parent."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    c = child.where(F.col(column).isNotNull())
    return c.join(keys, c[column] == keys._parent_key, "left_anti")


def tuple_text(columns: list[str]) -> Column:
    """Values cast to text joined by '|', NULL written as NULL."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Tuples seen more than once (NULLs group together): (columns, tuple_text, occurrences)."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(",".join(columns)).alias("columns"),
                    tuple_text(columns).alias("tuple_text"), "occurrences"))


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is zero or negative, with ``failing_value``; NULL passes."""
    return df.where(F.col(column) <= 0).withColumn(
        "failing_value", F.col(column).cast("double"))


def check_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose value lies outside the inclusive range; NULL passes."""
    c = F.col(column)
    return df.where((c < low) | (c > high)).withColumn("failing_value", c.cast("double"))


# -- business rules -------------------------------------------------------------
def won_without_amount(opp: DataFrame) -> DataFrame:
    """Won deals whose amount is NULL, zero or negative (``isclosed`` is not consulted)."""
    a = F.col("amount")
    return opp.where(F.col("iswon") & (a.isNull() | (a <= 0))).select(
        "opportunity_id", "stagename", "amount")


def negative_amounts(opp: DataFrame) -> DataFrame:
    """Deals with a negative amount; zero and NULL pass."""
    return opp.where(F.col("amount") < 0).select("opportunity_id", "amount")


def converted_without_opportunity(lead: DataFrame) -> DataFrame:
    """Staged leads marked converted that carry no converted opportunity id."""
    return lead.where(F.col("isconverted") & F.col("convertedopportunityid").isNull()).select(
        "lead_id", "isconverted", "convertedopportunityid")


def fct_converted_without_opportunity(fct_lead: DataFrame) -> DataFrame:
    """The same rule on the lead fact, with the lead's name."""
    return fct_lead.where(F.col("is_converted") & F.col("converted_opportunity_id").isNull()).select(
        "lead_id", "lead_full_name", "is_converted", "converted_opportunity_id")


def closed_case_without_date(fct_case: DataFrame) -> DataFrame:
    """Closed cases (by flag, not status text) without a closing time."""
    return fct_case.where(F.col("is_closed") & F.col("closed_at").isNull()).select(
        "case_id", "case_number", "is_closed", "closed_at")


def far_future_close(fct_opportunity: DataFrame, as_of: _dt.datetime,
                     years: int = 5) -> DataFrame:
    """Deals closing later than the run date plus ``years`` (that day itself passes)."""
    limit = F.add_months(F.lit(as_of.date()), 12 * years)
    return fct_opportunity.where(F.col("close_date") > limit).select(
        "opportunity_id", "opportunity_name", "close_date")


# -- fused counting -------------------------------------------------------------
def fused_failure_counts(df: DataFrame, counters: dict[str, Column]) -> DataFrame:
    """One aggregate over ``df`` computing every counter; one row out per counter.

    ``counters`` maps a check id to an aggregate expression.  The single row
    of results is turned into (check_id, failures) rows.
    """
    if not counters:
        raise ValueError("no counters")
    ids = list(counters)
    agg = df.agg(*[counters[i].cast("bigint").alias(f"_f{n}") for n, i in enumerate(ids)])
    pairs = F.array(*[F.struct(F.lit(i).alias("check_id"), F.col(f"_f{n}").alias("failures"))
                      for n, i in enumerate(ids)])
    return agg.select(F.explode(pairs).alias("_p")).select("_p.check_id", "_p.failures")


def count_true(predicate: Column) -> Column:
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0)))


def fused_unique_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Duplicated-value counts for several columns of one table in one shuffle.

    Each row is expanded into one (check, value) pair per checked column;
    a grouped count finds the values seen twice, and a second count per check
    gives the number of such values.  ``columns`` maps check id -> column.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("check_id"), F.col(c).cast("string").alias("value"))
                      for i, c in columns.items()])
    exploded = df.select(F.explode(pairs).alias("_p")).select("_p.check_id", "_p.value")
    dups = (exploded.where(F.col("value").isNotNull())
            .groupBy("check_id", "value").count().where(F.col("count") > 1))
    return dups.groupBy("check_id").agg(F.count(F.lit(1)).alias("failures"))


def column_drift(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Per column of ``right`` but ``key``: rows in both tables whose two values differ.

    NULL equals NULL; values are compared exactly, in one join and one pass.
    """
    columns = [c for c in right.columns if c != key]
    pairs = left.select(F.col(key), F.struct(*columns).alias("l")).join(
        right.select(F.col(key), F.struct(*columns).alias("r")), key)
    counts = pairs.agg(F.count(F.lit(1)).alias("compared_rows"), *[
        F.count(F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")), 1)).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("differing_rows")) for c in columns])
    return counts.select("compared_rows", F.explode(rows).alias("d")).select("d.*", "compared_rows")


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Total rows and NULL count per column, with ``warn`` on any NULL, in one pass.

    One row per column: (column_name, total_rows, null_count, status).
    """
    agg = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[count_true(F.col(c).isNull()).cast("bigint").alias(f"_n{i}")
                   for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                     for i, c in enumerate(columns)])
    out = agg.select(F.col("_total").alias("total_rows"), F.explode(rows).alias("_r"))
    return out.select("_r.column_name", "total_rows", "_r.null_count",
                      F.when(F.col("_r.null_count") > 0, "warn").otherwise("ok").alias("status"))


def source_freshness(tables: dict[str, DataFrame], as_of: _dt.datetime,
                     warn_hours: float = 24, error_hours: float = 48,
                     stamp: str = "systemmodstamp") -> DataFrame:
    """Age in hours of each table's newest load stamp: pass, warn or error.

    An empty table, or one whose stamps are all NULL, is an error.
    """
    parts = [df.agg(F.max(stamp).alias("max_loaded_at"))
             .select(F.lit(name).alias("source_name"), "max_loaded_at")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = micros_between(as_of_ts(as_of), "max_loaded_at")
    out = out.withColumn("age_hours", age.cast("double") / F.lit(3_600_000_000.0))
    h = F.col("age_hours")
    return out.withColumn("status", F.when(h.isNull(), "error").when(h <= warn_hours, "pass")
                          .when(h <= error_hours, "warn").otherwise("error"))
