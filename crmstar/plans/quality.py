"""The declared data-quality suite and its report.

Checks are declared as data (``Check``) against named models: raw tables
(``crm_account``), staged tables (``stage_account``), lookups, enrichment
tables, dimensions and facts.  ``quality_report`` evaluates all of them with
as few passes as possible: every row-level check on a model (not-null,
accepted values, positive, range, business rules) is one counter in a single
aggregate over that model; every uniqueness check on a model shares one
shuffle; combination and relationship checks run one grouped pass each, with
the child side reduced to distinct keys before its anti join.

``failing_rows`` gives the violating rows of any check, for audit storage.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checks as ops
from ..sources.schemas import CORE_TABLES

ModelSource = Callable[[str], DataFrame]
_ORPHANS = "check_id string, value string"


@dataclass(frozen=True)
class Check:
    model: str
    column: str | None
    test: str
    severity: str = "error"
    critical: bool = False
    values: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None
    columns: tuple[str, ...] = ()
    low: float | None = None
    high: float | None = None

    @property
    def check_id(self) -> str:
        raw = f"{self.model}__{self.column or 'rule'}__{self.test}"
        return re.sub(r"[^A-Za-z0-9_]", "_", raw)

    @property
    def column_name(self) -> str | None:
        return ",".join(self.columns) if self.columns else self.column


W, E = "warn", "error"

# Raw key columns declared unique and not NULL, plus user names.
UNIQUE_KEY_CHECKS = [Check(t, "id", "unique", W) for t in CORE_TABLES] + [
    Check("crm_user", "username", "unique", W)]

NOT_NULL_CHECKS = [Check(t, "id", "not_null", W) for t in CORE_TABLES] + [
    Check("crm_opportunity", "accountid", "not_null", W),
    Check("case_history", "caseid", "not_null", W),
    Check("opportunity_history", "opportunityid", "not_null", W),
    Check("crm_user", "username", "not_null", W),
]

# Allowed values of picklist-like columns.
PHASES = ("Early", "Mid", "Late", "Closed")
OUTCOMES = ("Won", "Lost", "Open")
LIFECYCLE = ("Converted", "Deleted", "Active")
ACCEPTED_CHECKS = [
    Check("opportunity_stage_lookup", "pipeline_phase", "accepted_values", E, values=PHASES),
    Check("opportunity_enriched", "pipeline_phase", "accepted_values", W, values=PHASES),
    Check("opportunity_enriched", "opportunity_outcome", "accepted_values", E, values=OUTCOMES),
    Check("fct_opportunity", "opportunity_outcome", "accepted_values", E, True, values=OUTCOMES),
    Check("lead_enriched", "lead_lifecycle_stage", "accepted_values", E, values=LIFECYCLE),
    Check("fct_lead", "lead_lifecycle_stage", "accepted_values", E, values=LIFECYCLE),
    Check("dim_account", "account_type", "accepted_values", W,
          values=("Customer - Direct", "Customer - Channel")),
    Check("dim_account", "account_tier", "accepted_values", E,
          values=("Enterprise", "Mid-Market", "SMB", "Other")),
    Check("dim_account", "company_size", "accepted_values", E,
          values=("Large", "Medium", "Small", "Unknown")),
    Check("dim_contact", "preferred_contact_method", "accepted_values", E,
          values=("Email", "Phone", "Mobile", "None")),
    Check("dim_product", "price_range", "accepted_values", E,
          values=("Premium", "Standard", "Budget", "Unpriced")),
    Check("fct_opportunity", "deal_size_category", "accepted_values", E,
          values=("Small", "Medium", "Large", "Unknown")),
    Check("fct_case", "priority", "accepted_values", W,
          values=("Low", "Medium", "High", "Critical")),
    Check("fct_case", "resolution_speed", "accepted_values", E,
          values=("Fast", "Normal", "Slow", "Open")),
]

RELATIONSHIP_CHECKS = [
    Check("stage_case_history", "caseid", "relationships", W, parent=("stage_case", "case_id")),
    Check("stage_contact", "accountid", "relationships", W, parent=("stage_account", "account_id")),
    Check("stage_opportunity", "accountid", "relationships", W,
          parent=("stage_account", "account_id")),
    Check("stage_opportunity_history", "opportunityid", "relationships", W,
          parent=("stage_opportunity", "opportunity_id")),
    Check("dim_account", "owner_id", "relationships", E, parent=("dim_user", "user_id")),
    Check("dim_contact", "account_id", "relationships", E, parent=("dim_account", "account_id")),
    Check("fct_opportunity", "account_id", "relationships", E, True,
          parent=("dim_account", "account_id")),
    Check("fct_case", "account_id", "relationships", E, parent=("dim_account", "account_id")),
    Check("fct_opportunity", "account_sk", "relationships", E,
          parent=("dim_account", "account_sk")),
    Check("fct_case", "account_sk", "relationships", E, parent=("dim_account", "account_sk")),
    Check("fct_opportunity", "owner_sk", "relationships", E, parent=("dim_user", "user_sk")),
    Check("fct_lead", "owner_sk", "relationships", E, parent=("dim_user", "user_sk")),
]

COMBINATION_CHECKS = [
    Check("stage_opportunity_history", None, "unique_combination", W,
          columns=("opportunity_history_id", "opportunityid")),
    Check("dim_account", None, "unique_combination", E, columns=("account_id", "account_name")),
    Check("fct_opportunity", None, "unique_combination", E,
          columns=("opportunity_id", "fiscal_year", "fiscal_quarter")),
    Check("fct_case", None, "unique_combination", E, columns=("case_id", "case_number")),
    Check("fct_lead", None, "unique_combination", E, columns=("lead_id", "lead_lifecycle_stage")),
]

POSITIVE_CHECKS = [
    Check("stage_opportunity", "amount", "positive", W),
    Check("stage_opportunity", "probability", "positive", W),
]

BETWEEN_CHECKS = [
    Check("fct_opportunity", "probability", "between", E, low=0, high=100),
    Check("fct_case", "hours_to_resolve", "between", W, low=0, high=8760),
]


def _keys(model: str, severity: str, unique: list[str], not_null: list[str],
          critical: tuple[str, ...] = ()) -> list[Check]:
    out = [Check(model, c, "unique", severity, c in critical) for c in unique]
    out += [Check(model, c, "not_null", severity, c in critical) for c in not_null]
    return out


# Unique and not-null declarations on lookups, enrichment, dimensions and facts.
MODEL_KEY_CHECKS = (
    _keys("lead_status_lookup", E, ["lead_status", "sort_order"],
          ["lead_status", "status_label", "sort_order"])
    + _keys("opportunity_stage_lookup", E, ["stage_name", "sort_order"],
            ["stage_name", "pipeline_phase", "sort_order"])
    + _keys("opportunity_enriched", E, ["opportunity_id"],
            ["opportunity_id", "opportunity_outcome", "accountid"])
    + _keys("case_enriched", E, ["case_id"], ["case_id", "case_status"])
    + _keys("lead_enriched", E, ["lead_id"], ["lead_id", "lead_lifecycle_stage"])
    + _keys("dim_account", E, ["account_sk", "account_id"],
            ["account_sk", "account_id", "account_name", "owner_id"])
    + _keys("dim_contact", E, ["contact_sk", "contact_id"],
            ["contact_sk", "contact_id", "full_name", "is_contactable"])
    + _keys("dim_user", E, ["user_sk", "user_id", "username"],
            ["user_sk", "user_id", "full_name", "username", "is_active", "is_manager",
             "is_standard_active_user"])
    + _keys("dim_campaign", E, ["campaign_sk", "campaign_id"],
            ["campaign_sk", "campaign_id", "campaign_name", "is_over_budget"])
    + _keys("dim_product", E, ["product_sk", "product_id"],
            ["product_sk", "product_id", "product_name", "is_active", "has_active_pricing"])
    + _keys("dim_date", E, ["date_day"], ["date_day"])
    + _keys("fct_opportunity", E, ["opportunity_sk", "opportunity_id"],
            ["opportunity_sk", "opportunity_id", "account_id", "opportunity_outcome",
             "is_closed", "is_won", "loaded_at", "model_name"],
            critical=("opportunity_id", "account_id", "opportunity_outcome"))
    + _keys("fct_case", E, ["case_sk", "case_id", "case_number"],
            ["case_sk", "case_id", "case_number", "case_status", "is_closed", "loaded_at",
             "model_name"], critical=("case_id",))
    + _keys("fct_lead", E, ["lead_sk", "lead_id"],
            ["lead_sk", "lead_id", "lead_status", "lead_lifecycle_stage", "is_converted",
             "loaded_at", "model_name"], critical=("lead_id",))
)

RULE_CHECKS = [
    Check("stage_opportunity", None, "won_without_amount", E),
    Check("stage_opportunity", None, "negative_amounts", E),
    Check("stage_lead", None, "converted_without_opportunity", E),
    Check("fct_lead", None, "fct_converted_without_opportunity", E),
    Check("fct_case", None, "closed_case_without_date", E),
    Check("fct_opportunity", None, "far_future_close", E),
]

ALL_CHECKS: list[Check] = (UNIQUE_KEY_CHECKS + NOT_NULL_CHECKS + ACCEPTED_CHECKS
                           + RELATIONSHIP_CHECKS + COMBINATION_CHECKS + POSITIVE_CHECKS
                           + BETWEEN_CHECKS + MODEL_KEY_CHECKS + RULE_CHECKS)

MODEL_GROUPS = {"enrichment": ("opportunity_enriched", "case_enriched", "lead_enriched")}


def is_model_check(check: Check) -> bool:
    """Checks on enrichment, dimension and fact models (their failures are stored)."""
    return (check.model in MODEL_GROUPS["enrichment"]
            or check.model.startswith(("dim_", "fct_")))


def _rule_predicate(test: str, as_of: _dt.datetime) -> Column:
    c = F.col
    if test == "won_without_amount":
        return c("iswon") & (c("amount").isNull() | (c("amount") <= 0))
    if test == "negative_amounts":
        return c("amount") < 0
    if test == "converted_without_opportunity":
        return c("isconverted") & c("convertedopportunityid").isNull()
    if test == "fct_converted_without_opportunity":
        return c("is_converted") & c("converted_opportunity_id").isNull()
    if test == "closed_case_without_date":
        return c("is_closed") & c("closed_at").isNull()
    if test == "far_future_close":
        return c("close_date") > F.add_months(F.lit(as_of.date()), 60)
    raise KeyError(test)


def _row_predicate(check: Check, as_of: _dt.datetime) -> Column:
    col = F.col(check.column) if check.column else None
    if check.test == "not_null":
        return col.isNull()
    if check.test == "positive":
        return col <= 0
    if check.test == "between":
        return (col < check.low) | (col > check.high)
    if check.test == "accepted_values":
        return col.isNotNull() & ~col.isin(list(check.values))
    return _rule_predicate(check.test, as_of)


def failing_rows(check: Check, model: ModelSource, as_of: _dt.datetime) -> DataFrame:
    """The rows a check returns (its failures)."""
    df = model(check.model)
    if check.test == "unique":
        return ops.check_unique(df, check.column)
    if check.test == "accepted_values":
        return ops.check_accepted_values(df, check.column, list(check.values))
    if check.test == "relationships":
        return ops.orphan_rows(df, check.column, model(check.parent[0]), check.parent[1])
    if check.test == "unique_combination":
        return ops.check_unique_combination(df, list(check.columns))
    return df.where(_row_predicate(check, as_of))


def _catalog(spark: SparkSession, checks: list[Check]) -> DataFrame:
    rows = [(c.check_id, c.model, c.column_name, c.test, c.severity, c.critical)
            for c in checks]
    return spark.createDataFrame(
        rows, "check_id string, model string, column_name string, test_name string, "
              "severity string, is_critical boolean")


def failure_counts(checks: list[Check], model: ModelSource,
                   as_of: _dt.datetime) -> DataFrame:
    """(check_id, failures) for every check, reading each model as few times as possible."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    for name, group in by_model.items():
        df = model(name)
        counters: dict[str, Column] = {}
        uniques: dict[str, str] = {}
        for c in group:
            if c.test == "unique":
                uniques[c.check_id] = c.column
            elif c.test == "accepted_values":
                counters[c.check_id] = F.count_distinct(F.when(_row_predicate(c, as_of), F.col(c.column)))
            elif c.test in ("relationships", "unique_combination"):
                continue
            else:
                counters[c.check_id] = ops.count_true(_row_predicate(c, as_of))
        if counters:
            parts.append(ops.fused_failure_counts(df, counters))
        if uniques:
            parts.append(ops.fused_unique_counts(df, uniques))
        for c in group:
            if c.test == "relationships":
                orphans = ops.check_relationships(df, c.column, model(c.parent[0]), c.parent[1])
                parts.append(orphans.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint")
                                         .alias("failures"))
                             .select(F.lit(c.check_id).alias("check_id"), "failures"))
            elif c.test == "unique_combination":
                dups = ops.check_unique_combination(df, list(c.columns))
                parts.append(dups.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                             .select(F.lit(c.check_id).alias("check_id"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, model: ModelSource, as_of: _dt.datetime,
                   checks: list[Check] | None = None,
                   stored: DataFrame | None = None) -> DataFrame:
    """One row per check: model, column, test, severity, failures, status, critical flag.

    With ``stored`` (the table written by ``stored_failures``), the failures
    of model checks are counted from it instead of being evaluated again.
    """
    checks = ALL_CHECKS if checks is None else checks
    catalog = _catalog(spark, checks)
    if stored is None:
        counts = failure_counts(checks, model, as_of)
    else:
        rest = [c for c in checks if not is_model_check(c)]
        counts = stored.groupBy("check_id").agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        if rest:
            counts = counts.unionByName(failure_counts(rest, model, as_of))
    df = catalog.join(counts, "check_id", "left").withColumn(
        "failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
    return df.select(
        "model", "column_name", "test_name", "severity", "failures",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"),
        "is_critical",
    )


def _as_json(df: DataFrame):
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))


def orphan_keys(model: ModelSource, checks: list[Check] | None = None) -> DataFrame:
    """(check_id, value): keys without a parent, once per relationship check on a model."""
    parts = [ops.check_relationships(model(c.model), c.column, model(c.parent[0]), c.parent[1])
             .select(F.lit(c.check_id).alias("check_id"), "value")
             for c in (ALL_CHECKS if checks is None else checks)
             if is_model_check(c) and c.test == "relationships"]
    return reduce(DataFrame.unionByName, parts) if parts else model_session(model).createDataFrame([], _ORPHANS)


def stored_failures(model: ModelSource, as_of: _dt.datetime,
                    checks: list[Check] | None = None,
                    orphans: DataFrame | None = None) -> DataFrame:
    """Failing rows of every model check as (check_id, model, column, test, JSON row).

    Checks whose failures are whole rows (not-null, range, business rules,
    relationships) share one pass per model that tags each failing row with
    every check it fails; uniqueness and accepted-value checks on one model
    share one grouped pass; each combination check is one pass over its
    columns.  So a wide fact is read in full once, not once per check.
    ``orphans`` are the stored ``orphan_keys``: as their size is known, Spark
    need not shuffle the wide rows to find those with such a key.
    """
    checks = [c for c in (ALL_CHECKS if checks is None else checks) if is_model_check(c)]
    orphans = orphan_keys(model, checks) if orphans is None else orphans
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    for name, group in by_model.items():
        df = model(name)
        rows, fails = df, {}
        for c in group:
            if c.test == "relationships":
                key = f"_orphan_{c.column}"
                keys = orphans.where(F.col("check_id") == c.check_id).select(F.col("value").alias(key))
                rows = rows.join(keys, F.col(c.column).cast("string") == F.col(key), "left")
                fails[c.check_id] = F.col(key).isNotNull()
            elif c.test not in ("unique", "accepted_values", "unique_combination"):
                fails[c.check_id] = _row_predicate(c, as_of)
        if fails:
            # A plain filter: Parquet skips row groups in which no row can fail.
            failing = rows.where(reduce(Column.__or__, fails.values()))
            tags = F.array_compact(F.array(*[F.when(fail, F.lit(i)) for i, fail in fails.items()]))
            parts.append(failing.select(tags.alias("_tags"), _as_json(df).alias("failing_row"))
                         .select(F.explode("_tags").alias("check_id"), "failing_row"))
        grouped = [c for c in group if c.test in ("unique", "accepted_values")]
        if grouped:
            pairs = F.array_compact(F.array(*[
                F.when(F.col(c.column).isNotNull() if c.test == "unique"
                       else _row_predicate(c, as_of),
                       F.struct(F.lit(c.check_id).alias("check_id"),
                                F.lit(c.test == "unique").alias("_dup_only"),
                                F.col(c.column).cast("string").alias("value")))
                for c in grouped]))
            counted = (df.select(F.explode(pairs).alias("_p")).select("_p.*")
                       .groupBy("check_id", "_dup_only", "value")
                       .agg(F.count(F.lit(1)).alias("occurrences"))
                       .where(~F.col("_dup_only") | (F.col("occurrences") > 1)))
            parts.append(counted.select(
                "check_id", F.to_json(F.struct("value", "occurrences")).alias("failing_row")))
        for c in group:
            if c.test == "unique_combination":
                repeated = failing_rows(c, model, as_of)
                parts.append(repeated.select(F.lit(c.check_id).alias("check_id"),
                                             _as_json(repeated).alias("failing_row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    info = [(c.check_id, c.model, c.column_name, c.test) for c in checks]
    catalog = model_session(model).createDataFrame(
        info, "check_id string, model string, column_name string, test_name string")
    return out.join(F.broadcast(catalog), "check_id").select(
        "check_id", "model", "column_name", "test_name", "failing_row")


def write_failures(model: ModelSource, as_of: _dt.datetime, root: str) -> str:
    """Store the failing rows of every model check under ``root``, partitioned by check; return their path."""
    spark, keys, path = model_session(model), f"{root}/orphan_keys", f"{root}/check_failures"
    orphan_keys(model).write.mode("errorifexists").parquet(keys)
    stored_failures(model, as_of, orphans=spark.read.schema(_ORPHANS).parquet(keys)) \
        .write.mode("errorifexists").partitionBy("check_id").parquet(path)
    return path


def model_session(model: ModelSource) -> SparkSession:
    return model("lead_status_lookup").sparkSession
