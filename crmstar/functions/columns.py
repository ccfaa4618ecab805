"""Reusable column expressions.

All are built-in Spark expressions (``Column -> Column``), so they stay inside
whole-stage code generation.  Conventions shared by every model:

* a derived flag is never NULL: a NULL condition counts as false (``flag``);
* "present" text is not NULL and not the empty string, without trimming;
* percentages are exact: the quotient is taken in decimals and rounded half
  away from zero to two places, then returned as a double;
* day and hour differences count calendar-day and clock-hour boundaries
  crossed, not elapsed 24- or 60-minute spans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text hashed in place of a NULL key part, so NULL and '' keys stay apart
# (the usual convention of surrogate-key helpers).
NULL_KEY_TOKEN = "_null_key_part_"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: Column | str) -> Column:
    """Lowercase hex MD5 of the natural key; parts are cast to text, joined by '-'."""
    texts = [F.coalesce(col_(p).cast("string"), F.lit(NULL_KEY_TOKEN)) for p in parts]
    joined = texts[0] if len(texts) == 1 else F.concat_ws("-", *texts)
    return F.md5(joined)


def flag(condition: Column) -> Column:
    """A boolean that treats an unknown (NULL) condition as false."""
    return F.coalesce(condition, F.lit(False))


def present(c: Column | str) -> Column:
    """Text is present: not NULL and not '' (spaces count as present)."""
    c = col_(c)
    return flag(c.isNotNull() & (c != F.lit("")))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL if either part is NULL."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed), as bigint."""
    return F.datediff(F.to_date(col_(end)), F.to_date(col_(start))).cast("bigint")


def hour_diff(end: Column | str, start: Column | str) -> Column:
    """Clock hours from ``start`` to ``end`` (hour marks crossed), as bigint."""
    end, start = col_(end), col_(start)
    return (day_diff(end, start) * 24 + F.hour(end) - F.hour(start)).cast("bigint")


def micros_between(end: Column | str, start: Column | str) -> Column:
    """Elapsed microseconds between zone-less times, whatever the session's time zone."""
    seconds = (col_(end) - col_(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def as_of_date(as_of: _dt.datetime) -> Column:
    return F.lit(as_of.date())


def as_of_ts(as_of: _dt.datetime) -> Column:
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def _exact(c: Column) -> Column:
    return c.cast("decimal(20,2)")


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` rounded half away from zero to 2 places.

    NULL when the divisor is 0 or NULL, or the numerator is NULL.  The
    quotient is computed in decimals, so 1.005 rounds to 1.01 as written,
    not to the nearest binary double's neighbour.
    """
    n, d = _exact(col_(numerator)), _exact(col_(denominator))
    quotient = F.try_divide(n * F.lit(100), d)
    return F.round(quotient, 2).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Double quotient; NULL instead of an error or infinity on a 0 or NULL divisor."""
    n = col_(numerator).cast("double")
    d = col_(denominator).cast("double")
    return F.when(d != F.lit(0.0), n / d)


def cents_to_dollars(cents: Column | str, scale: int = 2) -> Column:
    """Integer cents to dollars, rounded half away from zero to ``scale`` places."""
    exact = col_(cents).cast("decimal(38,0)") / F.lit(100)
    return F.round(exact, scale).cast("double")


def mean_of(c: Column | str) -> Column:
    """Mean of the non-NULL values as a double: exact sum divided by the count."""
    c = col_(c)
    return F.sum(c).cast("double") / F.count(c)


def audit_columns(df: DataFrame, model: str, as_of: _dt.datetime,
                  environment: str = "dev") -> DataFrame:
    """Append load time, model name, environment and load date."""
    return df.withColumns({
        "loaded_at": as_of_ts(as_of),
        "model_name": F.lit(model),
        "environment": F.lit(environment),
        "loaded_date": as_of_date(as_of),
    })


def size_band(c: Column | str, large: float, medium: float,
              labels: tuple[str, str, str, str] = ("Large", "Medium", "Small", "Unknown")) -> Column:
    """Three thresholds: >= large, >= medium, > 0, else the fallback label."""
    c = col_(c)
    return (F.when(c >= F.lit(large), labels[0])
            .when(c >= F.lit(medium), labels[1])
            .when(c > F.lit(0), labels[2])
            .otherwise(labels[3]))
