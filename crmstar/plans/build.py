"""Whole build runs: write the star schema, then check it.

A build stages the sources, writes the enrichment tables and dimensions,
builds the facts from the *written* enrichment and dimension tables (so no
model is computed twice), writes the calendar and facts, publishes every
table with its documentation, and runs the declared check suite over the
written tables.  Failures are reported and stored; they never stop the build
or remove a table.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF_DEFAULT
from ..operators import enrich, facts
from ..sources.catalog import publish_table
from ..sources.schemas import CORE_TABLES
from . import quality
from .star import StarBuild

# Enrichment models are stored under these table names.
MODEL_TABLE = {
    "opportunity_enriched": "int_opportunity_enriched",
    "case_enriched": "int_case_enriched",
    "lead_enriched": "int_lead_enriched",
}


def model_source(build: StarBuild, tables: dict[str, DataFrame] | None = None):
    """Resolve a check's model name to a DataFrame (written tables first)."""
    tables = tables or {}

    def get(name: str) -> DataFrame:
        if name in CORE_TABLES:
            return build.raw(name)
        if name.startswith("stage_"):
            return build.staged(name[len("stage_"):])
        if name == "lead_status_lookup":
            return build.lead_statuses
        if name == "opportunity_stage_lookup":
            return build.opportunity_stages
        table = MODEL_TABLE.get(name, name)
        if table in tables:
            return tables[table]
        return build.table(table)

    return get


def narrow_model(build: StarBuild, name: str, columns: list[str]) -> DataFrame:
    """``name`` for a check that reads ``columns``: without parents if the record has them all."""
    own = {"fct_opportunity": "deals", "fct_case": "cases", "fct_lead": "leads", "lead_enriched": "leads",
           "dim_account": "accounts", "dim_user": "users"}
    if name == "opportunity_enriched":
        df = enrich.with_stage(build.deals, build.opportunity_stages)
    elif name in own:
        df = getattr(build, own[name])
    else:
        return model_source(build)(name)
    if name.startswith("fct_") and columns in (["account_sk"], ["owner_sk"]):
        key, id_, parent = {"account_sk": ("account_sk", "account_id", build.accounts),
                            "owner_sk": ("user_sk", "user_id", build.users)}[columns[0]]
        keys = parent.select(F.col(id_).alias("_id"), F.col(key).alias(columns[0]))
        return df.join(keys, df[columns[0].replace("_sk", "_id")] == keys._id, "left")
    return df if set(columns) <= set(df.columns) else model_source(build)(name)


@dataclass
class BuildResult:
    root: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)


def write_star(build: StarBuild, root: str, database: str | None = None,
               publish: bool = True) -> BuildResult:
    """Write the 13 star-schema tables under ``root`` and publish them."""
    spark = build.spark
    result = BuildResult(root)

    def emit(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/tables/{name}"
        if publish:
            publish_table(df, name, path, database,
                          database_location=f"{root}/{database}.db" if database else None)
        else:
            df.write.mode("errorifexists").parquet(path)
        result.paths[name] = path
        result.tables[name] = spark.read.parquet(path)
        return result.tables[name]

    deals, cases, leads = build.opportunity_context, build.case_context, build.lead_context
    others = {name: build.table(name) for name in build.TABLES
              if name.startswith("dim_") or name == "fct_opportunity_stage_history"}
    chains = [
        lambda: emit("fct_opportunity", facts.fct_opportunity(
            emit("int_opportunity_enriched", deals), build.as_of, build.environment)),
        lambda: emit("fct_lead", facts.fct_lead(
            emit("int_lead_enriched", leads), build.as_of, build.environment)),
        lambda: emit("fct_case", facts.fct_case(
            emit("int_case_enriched", cases), build.as_of, build.environment)),
        lambda: [emit(name, df) for name, df in others.items()],
    ]
    # Two at a time: one's tasks use the cores that the other's last tasks and commits leave idle.
    with ThreadPoolExecutor(2) as pool:
        for chain in [pool.submit(inheritable_thread_target(spark)(c)) for c in chains]:
            chain.result()
    result.paths = {name: result.paths[name] for name in build.TABLES}
    result.tables = {name: result.tables[name] for name in build.TABLES}
    return result


def row_counts(result: BuildResult) -> DataFrame:
    """(table_name, row_count) for every written table, counted from storage."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in result.tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks(spark: SparkSession, build: StarBuild, result: BuildResult,
               as_of: _dt.datetime) -> tuple[str, str]:
    """Write the check report and the stored failing rows; return both paths."""
    source = model_source(build, result.tables)
    report_path = f"{result.root}/quality_report"
    failures_path = quality.write_failures(source, as_of, result.root)
    stored = spark.read.parquet(failures_path)
    quality.quality_report(spark, source, as_of, stored=stored) \
        .write.mode("errorifexists").parquet(report_path)
    return report_path, failures_path


def build_star_schema(spark: SparkSession, base_dir: str, root: str,
                      as_of: _dt.datetime = AS_OF_DEFAULT, environment: str = "dev",
                      database: str | None = None) -> DataFrame:
    """Full build under ``root``; returns (table_name, row_count) of the written tables."""
    build = StarBuild(spark, base_dir, as_of, environment)
    build.publish_staging()
    result = write_star(build, root, database)
    run_checks(spark, build, result, as_of)
    return row_counts(result)
