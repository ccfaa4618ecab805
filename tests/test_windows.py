"""Sliced window metrics equal plain windows, including NULL keys, NULL times and ties."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crmstar.operators.windows import (
    CountBefore,
    Lag,
    RowNumber,
    RunningSum,
    Total,
    _tie_borders,
    amount_slice,
    day_slice,
    hour_slice,
    sliced_windows,
)


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    base = dt.datetime(2023, 1, 1)
    out = []
    for i in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        amount = None if rnd.random() < 0.1 else rnd.choice([0, -3, 5, 5, 120, 9999, 250000])
        out.append((f"id{i:05d}", key, ts, amount, rnd.choice(["s1", "s2", None])))
    return out


@pytest.mark.parametrize("crowded_rows", [0, 600, 100_000])  # every key sliced, one, none
def test_sliced_equals_plain_windows(spark, crowded_rows):
    df = spark.createDataFrame(_rows(3000, 7), "id string, k string, ts timestamp_ntz, "
                                               "amount long, status string")
    ts, tie = F.col("ts"), F.col("id")
    got = sliced_windows(df, ["k"], hour_slice(ts), [
        RowNumber("rn_desc", ts, tie, descending=True),
        RowNumber("rn_asc", ts, tie),
        Lag("prev", F.col("status"), ts, tie),
        RunningSum("run", F.col("amount"), ts, tie),
        CountBefore("before", ts),
        Total("cnt"),
        Total("tot", F.col("amount")),
    ], crowded_rows=crowded_rows)
    got = sliced_windows(got, ["k"], amount_slice(F.col("amount")), [
        RowNumber("rn_amount", F.col("amount"), tie, descending=True)], crowded_rows=crowded_rows, slice_nulls=True)

    w = Window.partitionBy("k")
    asc = w.orderBy(ts.asc_nulls_last(), tie.asc())
    expected = df.select(
        "id",
        F.row_number().over(w.orderBy(ts.desc_nulls_last(), tie.asc())).alias("rn_desc"),
        F.row_number().over(asc).alias("rn_asc"),
        F.lag("status").over(asc).alias("prev"),
        F.sum("amount").over(asc.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.when(ts.isNull(), 0).otherwise(F.rank().over(w.orderBy(ts.asc_nulls_last())) - 1)
        .alias("before"),
        F.count(F.lit(1)).over(w).alias("cnt"),
        F.sum("amount").over(w).alias("tot"),
        F.row_number().over(w.orderBy(F.col("amount").desc_nulls_last(), tie.asc())).alias("rn_amount"),
    )
    cols = ["id", "rn_desc", "rn_asc", "prev", "run", "before", "cnt", "tot", "rn_amount"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in expected.select(*cols).collect())
    assert len(a) == 3000
    assert a == b


def test_multi_column_keys_with_nulls(spark):
    rows = [(f"i{i}", ["x", None][i % 2], [1, 2, None][i % 3], dt.datetime(2023, 1, 1 + i % 5))
            for i in range(60)]
    df = spark.createDataFrame(rows, "id string, a string, b long, ts timestamp_ntz")
    got = sliced_windows(df, ["a", "b"], day_slice(F.col("ts")), [
        RowNumber("rn", F.col("ts"), F.col("id"), descending=True), Total("n")], crowded_rows=10)
    w = Window.partitionBy("a", "b")
    exp = df.select("id", F.row_number().over(w.orderBy(F.col("ts").desc(), "id")).alias("rn"),
                    F.count(F.lit(1)).over(w).alias("n"))
    assert sorted(map(tuple, got.select("id", "rn", "n").collect())) == \
        sorted(map(tuple, exp.collect()))


def test_hot_key_is_spread_over_many_slices(spark):
    # A made-up table where one owner holds a third of 300,000 rows over 90 days.
    n = 300_000
    df = spark.range(n).select(
        F.format_string("r%07d", F.col("id")).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 5000).cast("string"))).alias("k"),
        (F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")
         + F.make_dt_interval(secs=(F.col("id") * 7919 % (90 * 86400)).cast("decimal(18,6)")))
        .alias("ts"))
    groups = df.groupBy("k", hour_slice(F.col("ts")).alias("s")).count()
    largest = groups.agg(F.max("count")).first()[0]
    assert largest < 0.001 * n
    got = sliced_windows(df, ["k"], hour_slice(F.col("ts")),
                         [RowNumber("rn", F.col("ts"), F.col("id"), descending=True)], crowded_rows=10_000)
    hot = got.where(F.col("k") == "hot").agg(F.min("rn"), F.max("rn"), F.count(F.lit(1))).first()
    assert (hot[0], hot[1]) == (1, hot[2])


def test_rows_without_a_value_are_spread_over_many_slices(spark):
    # Made-up deals of one account, none of which has an amount.
    df = spark.range(50_000).select(F.format_string("r%07d", F.col("id") * 7 % 50_000).alias("id"), F.lit("hot").alias("k"),
                                    F.lit(None).cast("decimal(18,2)").alias("amount"))
    slices = df.withColumn("borders", _tie_borders(df, F.col("id"))).select(F.expr("size(filter(borders, b -> b <= id))").alias("slice"))
    sizes = slices.groupBy("slice").count().agg(F.max("count"), F.count("*")).first()
    assert sizes[0] < 2_500 and sizes[1] > 200
    got = sliced_windows(df, ["k"], amount_slice(F.col("amount")),
                         [RowNumber("rn", F.col("amount"), F.col("id"), descending=True)], crowded_rows=1_000, slice_nulls=True)
    assert got.where(F.col("rn") != F.substring("id", 2, 7).cast("long") + 1).count() == 0 and got.count() == 50_000
