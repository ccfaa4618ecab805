"""Incremental loads, upserts, column alignment and Type 2 snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crmstar.operators import history, incremental
from crmstar.sources.state import read_latest, write_next

from _snapshot_helpers import two_runs
from builders import staged, ts


def test_high_water_is_strict(spark):
    t = dt.datetime(2023, 5, 1)
    target = spark.createDataFrame([("a", t)], "k string, at timestamp_ntz")
    source = spark.createDataFrame(
        [("b", t - dt.timedelta(hours=1)), ("c", t), ("d", t + dt.timedelta(hours=1)), ("e", None)],
        "k string, ts timestamp_ntz")
    got = incremental.rows_after_high_water(source, target, "ts", "at")
    assert [r.k for r in got.collect()] == ["d"]
    empty = target.where(F.lit(False))
    assert incremental.rows_after_high_water(source, empty, "ts", "at").count() == 4
    assert incremental.rows_after_high_water(source, None, "ts", "at").count() == 4


def test_merge_upsert_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    changes = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v long")
    once = incremental.merge_upsert(target, changes, "k")
    twice = incremental.merge_upsert(once, changes, "k")
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 20), ("c", 30)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_sync_columns_follows_the_change_set(spark):
    target = spark.createDataFrame([("a", 1, True)], "k string, year int, legacy boolean")
    changes = spark.createDataFrame([("b", 2024, "x")], "k string, year long, extra string")
    got = incremental.merge_with_schema_sync(target, changes, "k")
    assert got.schema == changes.schema
    assert sorted(map(tuple, got.collect())) == [("a", 1, None), ("b", 2024, "x")]


def test_versioned_state_round_trip(spark, scratch):
    state = f"{scratch}/state-roundtrip"
    assert read_latest(spark, state) is None
    write_next(spark.createDataFrame([(1,)], "x long"), state)
    write_next(spark.createDataFrame([(2,)], "x long"), state)
    assert [r.x for r in read_latest(spark, state).collect()] == [2]


def _accounts(spark, rating, city):
    return staged(spark, "crm_account", [
        {"id": "A1", "name": "Acme", "rating": rating, "billingcity": city,
         "createddate": ts("2022-01-01 00:00:00")},
        {"id": "A2", "name": "Beta", "rating": "Warm", "createddate": ts("2022-01-01 00:00:00")},
    ])


def test_snapshot_versions(spark):
    t1, t2 = dt.datetime(2023, 7, 1), dt.datetime(2024, 2, 1)
    run1 = history.snapshot_account(None, _accounts(spark, None, "Oslo"), t1)
    # A1: rating NULL -> Hot is a change; A2 vanishes and stays open.
    current = _accounts(spark, "Hot", "Oslo").where(F.col("account_id") == "A1")
    run2 = history.snapshot_account(run1, current, t2)
    rows = sorted(run2.collect(), key=lambda r: (r.account_id, r.valid_from))
    assert [(r.account_id, r.rating, r.valid_from, r.valid_to) for r in rows] == [
        ("A1", None, t1, t2), ("A1", "Hot", t2, None), ("A2", "Warm", t1, None)]
    assert len({r.scd_id for r in rows}) == 3
    # An untracked change alone writes nothing; rerunning changes nothing.
    moved = _accounts(spark, "Hot", "Bergen").where(F.col("account_id") == "A1")
    run3 = history.snapshot_account(run2, moved, t2)
    assert sorted(map(repr, run3.collect())) == sorted(map(repr, run2.collect()))


def test_snapshot_invariants_on_extract(spark, sf001):
    snap = two_runs(spark, sf001)
    per_key = snap.groupBy("opportunity_id").agg(
        F.sum(F.col("valid_to").isNull().cast("int")).alias("open"))
    assert per_key.where(F.col("open") != 1).count() == 0
    # Closed versions end where the next one starts.
    closed = snap.where(F.col("valid_to").isNotNull())
    opened = snap.select("opportunity_id", F.col("valid_from").alias("next_from"))
    joined = closed.join(opened, (closed.opportunity_id == opened.opportunity_id)
                         & (closed.valid_to == opened.next_from), "left_anti")
    assert joined.count() == 0
    assert snap.select("scd_id").distinct().count() == snap.count()
