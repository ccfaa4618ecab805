"""The command-line runner writes a job's result to a new folder."""

from __future__ import annotations

import os

from crmstar.__main__ import job_names, main


def test_cli_lists_jobs_and_writes_result(spark, sf0001, scratch):
    names = job_names()
    assert {"lead_funnel", "build_star_schema", "fct_opportunity"} <= set(names)
    out = os.path.join(scratch, "cli-lead-funnel")
    main(["lead_funnel", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select(
        "lead_source", "industry").distinct().count()
