"""Incremental loads: high-water filtering, upserts and column alignment.

The high-water mark is the latest source timestamp already held by the
target, taken as a scalar subquery on the target itself, so the filter is
planned as a plain predicate on the source scan (and reaches Parquet as a
pushed filter).  The test is strict: rows at the mark, older rows and NULL
timestamps are skipped.  A target with no rows has no mark and takes
everything, like a first load.

An upsert is an anti join of the target against the change set's keys plus
the change set itself: matched rows are replaced, new rows inserted and
nothing deleted.  Both sides are partitioned by the unique key, so no key is
hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def high_water_mark(target: DataFrame, target_ts: str):
    """The target's latest ``target_ts`` as a scalar-subquery column (NULL if empty)."""
    return target.select(F.max(target_ts)).scalar()


def rows_after_high_water(source: DataFrame, target: DataFrame | None, source_ts: str,
                          target_ts: str) -> DataFrame:
    """Source rows strictly newer than the target's mark; all rows without a target."""
    if target is None:
        return source
    mark = high_water_mark(target, target_ts)
    return source.where(mark.isNull() | (F.col(source_ts) > mark))


def merge_upsert(target: DataFrame | None, changes: DataFrame, key: str,
                 dedupe_changes: bool = False) -> DataFrame:
    """Replace matched rows by key, insert new ones, delete nothing.

    With ``dedupe_changes`` a key repeated in the change set is kept once
    (for change logs whose repeats are exact copies).
    """
    if dedupe_changes:
        changes = changes.dropDuplicates([key])
    if target is None:
        return changes
    keys = changes.select(F.col(key).alias("_merge_key"))
    kept = target.join(keys, target[key] == keys._merge_key, "left_anti")
    return kept.unionByName(changes)


def sync_columns(target: DataFrame, schema: StructType) -> DataFrame:
    """Align ``target`` to ``schema``: add missing columns as NULL, drop extra ones,
    and cast columns whose type changed."""
    present = {f.name: f.dataType for f in target.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f"`{f.name}`")
            cols.append((c if present[f.name] == f.dataType else c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def merge_with_schema_sync(target: DataFrame | None, changes: DataFrame, key: str,
                           dedupe_changes: bool = False) -> DataFrame:
    """Align the target's columns with the change set's, then upsert."""
    aligned = None if target is None else sync_columns(target, changes.schema)
    return merge_upsert(aligned, changes, key, dedupe_changes)
