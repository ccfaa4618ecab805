"""Two snapshot runs over an extract, the first seeing an earlier state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crmstar.operators import history
from crmstar.plans.star import StarBuild


def two_runs(spark, base_dir):
    t1, t2 = dt.datetime(2023, 7, 1), dt.datetime(2024, 2, 1)
    opp = StarBuild(spark, base_dir).staged("opportunity")
    cut = F.lit(t1).cast("timestamp_ntz")
    early = opp.where(F.col("createddate") <= cut).withColumn(
        "amount", F.when(F.col("lastmodifieddate") > cut, F.lit(None)).otherwise(F.col("amount")))
    run1 = history.snapshot_opportunity(None, early, t1)
    return history.snapshot_opportunity(run1, opp, t2)
