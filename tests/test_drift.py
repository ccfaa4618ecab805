"""Column drift from stored summaries against exact figures, and new loads that read only their own rows."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmstar.operators import drift
from crmstar.plans import jobs
from crmstar.sources.raw import read_raw


def _exact(spark, base_dir) -> dict:
    """Counts, sorted values and greatest gap of every column and month, from all rows."""
    out = {}
    for table, columns in drift.WATCHED.items():
        loads = defaultdict(list)
        for r in read_raw(spark, base_dir, table).select("systemmodstamp", *columns).collect():
            loads[r["systemmodstamp"].date().replace(day=1)].append(r)
        for column in columns:
            earlier: list[float] = []
            for month in sorted(loads):
                values = sorted(float(r[column]) for r in loads[month] if r[column] is not None and not math.isnan(float(r[column])))
                share = lambda xs, x: bisect.bisect_right(xs, x) / len(xs)
                gap = max(abs(share(values, x) - share(earlier, x)) for x in {*values, *earlier}) if values and earlier else None
                out[table, column, month] = len(loads[month]), values, gap
                earlier = sorted(earlier + values)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_is_close_to_exact_figures(spark, data_root, folder):
    exact = _exact(spark, f"{data_root}/{folder}")
    rows = jobs.column_drift(spark, f"{data_root}/{folder}").collect()
    assert {(r.table_name, r.column_name, r.load_month) for r in rows} == exact.keys() and len(rows) == len(exact)
    for r in rows:
        n, values, gap = exact[r.table_name, r.column_name, r.load_month]
        assert (r.row_count, r.null_count, r.distinct_count) == (n, n - len(values), len(set(values)))
        assert r.median_value == (values[math.ceil(len(values) / 2) - 1] if values else None)
        assert r["shift"] == (None if gap is None else pytest.approx(gap, abs=0.01))


def test_a_new_load_reads_only_its_own_rows(spark, sf001, scratch):
    whole = read_raw(spark, sf001, "crm_opportunity")
    old, new, state = f"{scratch}/drift_old", f"{scratch}/drift_new", f"{scratch}/drift_state"
    for folder, rows in ((old, whole.where("systemmodstamp < '2023-10-01'")), (new, whole.where("systemmodstamp >= '2023-09-01'").withColumn("amount", (F.col("amount") * 100).cast("decimal(18,2)")))):
        rows.write.parquet(f"{folder}/crm_opportunity.parquet")
        for table in ("crm_lead", "crm_account"):
            read_raw(spark, sf001, table).write.parquet(f"{folder}/{table}.parquet")
    first = {tuple(r) for r in jobs.column_drift_run(spark, old, state).collect()}
    second = {tuple(r) for r in jobs.column_drift_run(spark, new, state).collect()}
    months = {r[2] for r in first if r[0] == "crm_opportunity"}
    assert {r for r in first if r[2] < max(months)} <= second  # earlier rows are gone from the source, their figures stay
    assert len(second) > len(first)
    # Amounts in cents instead of dollars: the first such load stands out, and no load before it.
    shifts = {r[2]: r[-1] for r in second if r[1] == "amount" and r[3] > 20 and r[-1] is not None}
    broken = min(r[2] for r in second - first if r[1] == "amount")
    assert shifts[broken] > 0.7 and max(s for month, s in shifts.items() if month < broken) < 0.35


def test_gap_of_loads_with_ties():
    points = np.array([1.0, 1.0, 2.0, 5.0])
    assert drift.greatest_gap(points, np.array([1.0, 2.0]), np.array([3.0, 1.0])) == pytest.approx(0.25)
    assert drift.greatest_gap(points, np.array([9.0]), np.array([1.0])) == 1.0
