"""Skew-safe window metrics.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  CRM
data is skewed by nature (a web-intake user owning a tenth of all leads, one
account holding a large share of deals, every deal without an account in one
NULL group, a handful of quarters or industry/source pairs for the whole
table), so a single key can hold a third of all rows.

``sliced_windows`` computes the same results without ever gathering such a
key in one task.  Rows are counted per key first, which moves one number per
key and task.  The rows of ordinary keys are then windowed as usual.  Only a
*crowded* key, one with more rows than a task should sort, is split further by
a *slice*, a value that is monotone in the window's sort order (the creation
hour, or a logarithmic amount band), and each slice is windowed by itself.
Where many rows may lack that value, they are sliced by their tie breaker.
What precedes a slice (row count, sums, the last value) comes from one line of
statistics per crowded key and slice, aggregated before its shuffle.  Row
numbers, lags and running sums are the local value plus that prefix, which
equals the plain window exactly.

So the full rows are shuffled once, and joined only with the lines of crowded
keys' slices.  Where no key is crowded, adaptive execution drops that join.  Per-key
totals alone need no row shuffle at all: ``totals_by_key`` aggregates
partially, and the join back is broadcast or skew-split by adaptive
execution.  NULL keys and NULL slices are carried as a (value, is-null) pair
so that they form their own groups and join back without losses.

Every ordered metric sorts by ``ts`` (NULLs last) and then ``tie``
ascending, so ties are broken deterministically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that a task sorts at once, and the most keys that can count as crowded.
CROWDED_ROWS, CROWDED_KEYS = 100_000, 1_000
#: Slices of the rows without a value to sort by.
_TIE_SLICES = 256


@dataclass
class RowNumber:
    """1, 2, ... by ``ts`` (descending if asked, NULLs last), then ``tie`` ascending."""
    name: str
    ts: Column
    tie: Column
    descending: bool = False


@dataclass
class Lag:
    """Value of the previous row by ``ts`` ascending (NULLs last), then ``tie``."""
    name: str
    value: Column
    ts: Column
    tie: Column


@dataclass
class RunningSum:
    """Sum of ``value`` from the first row through the current one, same order as ``Lag``."""
    name: str
    value: Column
    ts: Column
    tie: Column


@dataclass
class CountBefore:
    """Rows of the key whose ``ts`` is strictly earlier; 0 when ``ts`` is NULL.

    The slice must be a non-decreasing function of ``ts``.
    """
    name: str
    ts: Column


@dataclass
class Total:
    """Whole-key aggregate: row count (``value`` None) or sum of ``value``."""
    name: str
    value: Column | None = None


def day_slice(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp or date: monotone in time."""
    return F.unix_date(F.to_date(ts)).cast("bigint")


def hour_slice(ts: Column) -> Column:
    """Hours since 1970-01-01 of a zone-less timestamp: monotone in time.

    Finer than a day, so even a bulk load that gives one key a third of all
    rows on a single day is spread over that day's hours, while a key's
    prefix table stays at most one line per hour of activity.
    """
    return F.floor(F.unix_seconds(ts.cast("timestamp")) / F.lit(3600)).cast("bigint")


def amount_slice(amount: Column) -> Column:
    """A signed logarithmic band of an amount, monotone in the amount.

    Zero is band 0, positive amounts bands >= 1 and negative amounts <= -1,
    with 32 bands per factor of e, so a hot key is spread over hundreds of
    slices for any realistic amount distribution.
    """
    a = amount.cast("double")
    magnitude = F.floor(F.log1p(F.abs(a)) * F.lit(32.0)) + F.lit(1)
    return (F.signum(a) * magnitude).cast("bigint")


def _key_columns(keys: list[str]) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for i, k in enumerate(keys):
        out[f"_wk{i}"] = F.coalesce(F.col(k).cast("string"), F.lit(""))
        out[f"_wn{i}"] = F.col(k).isNull()
    return out


def _order(ts: Column, tie: Column, descending: bool = False) -> list[Column]:
    return [ts.desc_nulls_last() if descending else ts.asc_nulls_last(), tie.asc()]


def totals_by_key(df: DataFrame, keys: list[str], totals: list[Total],
                  stats_source: DataFrame | None = None) -> DataFrame:
    """Add per-key totals: partial aggregation per key, joined back on the key."""
    key_cols = _key_columns(keys)
    names = list(key_cols)
    base = df.withColumns(key_cols)
    source = base if stats_source is None else stats_source.withColumns(key_cols)
    aggs = [(F.count(F.lit(1)) if t.value is None else F.sum(t.value)).alias(f"_wt_{t.name}")
            for t in totals]
    per_key = source.groupBy(*names).agg(*aggs)
    joined = base.join(per_key, on=names, how="left")
    out = {t.name: (F.col(f"_wt_{t.name}").cast("bigint") if t.value is None
                    else F.col(f"_wt_{t.name}")) for t in totals}
    result = joined.withColumns(out)
    return result.drop(*[c for c in result.columns if c.startswith("_w")])


def _is_crowded(source: DataFrame, key_names: list[str], rows: int) -> Column:
    """Whether a row's key has more than ``rows`` rows, or than a fixed small share of all rows if that is more.

    The share bounds the number of these keys, so every task can hold their
    hashes.  A key that shares its hash with one of them is split as well, which
    changes no result.
    """
    counts = source.groupBy(*key_names).agg(F.count(F.lit(1)).alias("_wrows"))
    share = counts.agg(F.coalesce(F.sum("_wrows"), F.lit(0)) / CROWDED_KEYS).scalar()
    crowded = counts.where(F.col("_wrows") > F.greatest(F.lit(rows), share))
    return F.array_contains(crowded.agg(F.collect_list(F.xxhash64(*key_names))).scalar(), F.xxhash64(*key_names))


def _tie_borders(rows: DataFrame, tie: Column) -> Column:
    """Values of ``tie`` in ascending order, drawn evenly from ``rows`` by hash."""
    drawn = rows.groupBy(F.pmod(F.xxhash64(tie), F.lit(_TIE_SLICES))).agg(F.min_by(tie, F.xxhash64(tie)).alias("_wtie"))
    return drawn.agg(F.sort_array(F.collect_set("_wtie"))).scalar()


def sliced_windows(df: DataFrame, keys: list[str], slice_expr: Column,
                   metrics: list, stats_source: DataFrame | None = None,
                   crowded_rows: int = CROWDED_ROWS, slice_nulls: bool = False) -> DataFrame:
    """Add the window ``metrics`` partitioned by ``keys`` to ``df``.

    ``slice_expr`` must be monotone in every ordered metric's sort order,
    with NULL slices holding exactly the rows that sort last.  With
    ``slice_nulls``, a key's rows of a NULL slice are spread as well; the ordered
    metrics must then share one ``tie``.
    ``stats_source`` may name an earlier, narrower frame with the same rows
    (for example the input before other window families were added), so the
    statistics branch reads only that and never recomputes earlier families.
    Keys of more than ``crowded_rows`` rows are split into slices.
    """
    if all(isinstance(m, Total) for m in metrics):
        return totals_by_key(df, keys, metrics, stats_source)
    key_cols = _key_columns(keys)
    key_names = list(key_cols)
    base = df.withColumns(key_cols)
    source = base if stats_source is None else stats_source.withColumns(key_cols)
    crowded = {"_wcrowd": _is_crowded(source, key_names, crowded_rows)}
    crowd, valueless = F.col("_wcrowd"), slice_expr.isNull()
    tie = next(m.tie for m in metrics if not isinstance(m, Total)) if slice_nulls else None
    borders = {} if tie is None else {"_wborders": _tie_borders(source.withColumns(crowded).where(crowd & valueless), tie)}
    last = F.size(F.filter("_wborders", lambda border: border <= tie)) if borders else F.lit(0)
    slice_cols = {
        "_wsn": crowd & valueless,
        "_wsv": F.when(crowd & valueless, last).when(crowd, slice_expr).otherwise(F.lit(0)).cast("bigint"),
    }
    part = key_names + list(slice_cols)
    base = base.withColumns(crowded | borders).withColumns(slice_cols)

    # Statistics of the crowded keys' slices, straight from the rows: partial aggregation
    # keeps this shuffle to one line per (key, slice) per task.
    stats = [F.count(F.lit(1)).alias("_wcnt")]
    for m in metrics:
        if isinstance(m, Lag):
            last_key = F.struct(m.ts.isNull(), m.ts, m.tie)
            stats.append(F.max_by(m.value, last_key).alias(f"_ws_{m.name}"))
        elif isinstance(m, (RunningSum, Total)) and m.value is not None:
            stats.append(F.sum(m.value).alias(f"_ws_{m.name}"))
    per_slice = source.withColumns(crowded | borders).where(crowd).withColumns(slice_cols).groupBy(*part).agg(*stats)

    w_key = Window.partitionBy(*key_names)
    asc = w_key.orderBy(F.col("_wsn").asc(), F.col("_wsv").asc())
    # Rows without a value come last and by ascending tie in either direction.
    desc = w_key.orderBy(F.col("_wsn").asc(), F.when(F.col("_wsn"), F.col("_wsv")).otherwise(-F.col("_wsv")).asc())
    before = (Window.unboundedPreceding, -1)
    prefix: dict[str, Column] = {}
    # Rows in earlier slices, ascending and descending; only the directions used.
    if any(isinstance(m, CountBefore) or (isinstance(m, RowNumber) and not m.descending)
           for m in metrics):
        prefix["_wba"] = F.coalesce(F.sum("_wcnt").over(asc.rowsBetween(*before)), F.lit(0))
    if any(isinstance(m, RowNumber) and m.descending for m in metrics):
        prefix["_wbd"] = F.coalesce(F.sum("_wcnt").over(desc.rowsBetween(*before)), F.lit(0))
    for m in metrics:
        if isinstance(m, Lag):
            prefix[f"_wp_{m.name}"] = F.lag(f"_ws_{m.name}").over(asc)
        elif isinstance(m, RunningSum):
            prefix[f"_wp_{m.name}"] = F.sum(f"_ws_{m.name}").over(asc.rowsBetween(*before))
        elif isinstance(m, Total):
            src = "_wcnt" if m.value is None else f"_ws_{m.name}"
            prefix[f"_wp_{m.name}"] = F.sum(src).over(w_key)
    per_slice = per_slice.withColumns(prefix).select(*part, *prefix)

    # Local windows within each (key, slice): the one shuffle of full rows.
    w_part = Window.partitionBy(*part)
    local: dict[str, Column] = {}
    for m in metrics:
        if isinstance(m, RowNumber):
            local[f"_wl_{m.name}"] = F.row_number().over(
                w_part.orderBy(*_order(m.ts, m.tie, m.descending)))
        elif isinstance(m, Lag):
            w = w_part.orderBy(*_order(m.ts, m.tie))
            local[f"_wl_{m.name}"] = F.lag(m.value).over(w)
            local[f"_wf_{m.name}"] = F.row_number().over(w) == F.lit(1)
        elif isinstance(m, RunningSum):
            w = w_part.orderBy(*_order(m.ts, m.tie)).rowsBetween(
                Window.unboundedPreceding, Window.currentRow)
            local[f"_wl_{m.name}"] = F.sum(m.value).over(w)
        elif isinstance(m, CountBefore):
            local[f"_wl_{m.name}"] = F.rank().over(w_part.orderBy(m.ts.asc_nulls_last())) - 1
        elif isinstance(m, Total):
            local[f"_wl_{m.name}"] = (F.count(F.lit(1)) if m.value is None else F.sum(m.value)).over(w_part)
        else:
            raise TypeError(f"unknown window metric {m!r}")
    windowed = base.withColumns(local)
    joined = windowed.join(per_slice, on=part, how="left")

    out: dict[str, Column] = {}
    for m in metrics:
        pre = F.col(f"_wp_{m.name}")
        if isinstance(m, RowNumber):
            offset = F.col("_wbd") if m.descending else F.col("_wba")
            out[m.name] = (F.coalesce(offset, F.lit(0)) + F.col(f"_wl_{m.name}")).cast("bigint")
        elif isinstance(m, Lag):
            out[m.name] = F.when(F.col(f"_wf_{m.name}"), pre).otherwise(F.col(f"_wl_{m.name}"))
        elif isinstance(m, RunningSum):
            loc = F.col(f"_wl_{m.name}")
            out[m.name] = (F.when(loc.isNull() & pre.isNull(), F.lit(None))
                           .otherwise(F.coalesce(pre, F.lit(0)) + F.coalesce(loc, F.lit(0))))
        elif isinstance(m, CountBefore):
            out[m.name] = (F.when(m.ts.isNull(), F.lit(0))
                           .otherwise(F.coalesce("_wba", F.lit(0)) + F.col(f"_wl_{m.name}"))).cast("bigint")
        elif isinstance(m, Total):
            total = F.when(crowd, pre).otherwise(F.col(f"_wl_{m.name}"))
            out[m.name] = total if m.value is not None else total.cast("bigint")
    result = joined.withColumns(out)
    return result.drop(*[c for c in result.columns if c.startswith("_w")])
