"""Incremental refreshes of the deal fact and the stage-transition fact.

Deal fact: enrichment and its windows run over *all* deals, then only deals
modified after the stored high-water mark are keyed, aligned to the stored
columns and merged on ``opportunity_id``.  Untouched rows therefore keep the
ranks, totals and ages of the run that wrote them; a full rebuild repairs
them.  Stage history: the high-water filter runs on the raw change log
*before* the joins, so only new changes are enriched, and a change repeated
in the log is stored once.

``maintain_fact_opportunity`` keeps the deal fact equal to a full build
instead.  A changed deal can alter other rows only through the rankings of its
account and the totals of its quarter, before and after the change; those
accounts and quarters are computed again, and nothing else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import audit_columns
from ..operators import enrich, facts
from ..operators.incremental import merge_upsert, merge_with_schema_sync, rows_after_high_water
from .star import StarBuild


def refresh_fact_opportunity(previous: DataFrame | None, build: StarBuild) -> DataFrame:
    """Next state of the deal fact given its previous state (None: first load)."""
    changed = rows_after_high_water(build.opportunity_context, previous,
                                    "lastmodifieddate", "last_modified_at")
    rows = facts.fct_opportunity(changed, build.as_of, build.environment)
    return merge_with_schema_sync(previous, rows, "opportunity_id")


def refresh_stage_history(previous: DataFrame | None, build: StarBuild) -> DataFrame:
    """Next state of the stage-transition fact given its previous state."""
    log = rows_after_high_water(build.staged("opportunity_history"), previous,
                                "createddate", "created_at")
    rows = facts.fct_opportunity_stage_history(log, build.staged("opportunity"),
                                               build.staged("account"), build.as_of,
                                               build.environment)
    if previous is None:
        return rows
    return merge_upsert(previous, rows, "opportunity_history_id", dedupe_changes=True)


_BY_ACCOUNT = ["rank_by_amount_in_account", "rank_by_recency_in_account", "total_account_pipeline", "prev_opportunity_stage"]
_BY_QUARTER = ["running_won_amount_in_quarter"]
_RANKED = [*_BY_ACCOUNT, *_BY_QUARTER]


def _sharing(rows: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """The deals of ``rows`` that share their ``keys`` with a row of ``touched``; NULL equals NULL."""
    groups = touched.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    return rows.join(groups, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_semi")


def _narrow(rows: DataFrame) -> DataFrame:
    """What rankings read, under the names of staged deals."""
    needed = ["amount", "stagename", "account_id", "is_won", "created_at", "fiscal_year", "fiscal_quarter"]
    return rows.select("opportunity_id", *[F.col(c).alias(facts.DEAL_NAMES.get(c, c)) for c in needed])


def changed_facts(changed: DataFrame, build: StarBuild) -> DataFrame:
    """The staged deals ``changed`` as rows of the deal fact, without rankings and load columns.

    Accounts grow with the deals, so they are merged and never sent whole to every task.
    """
    return facts.deal_facts(enrich.with_parents(
        enrich.deal_columns(changed, build.as_of), build.staged("account").hint("merge"), build.staged("user"),
        build.staged("campaign"), build.opportunity_stages))


def maintain_fact_opportunity(previous: DataFrame | None, fresh: DataFrame, build: StarBuild) -> DataFrame:
    """Next state of the deal fact after the deals of ``fresh`` were inserted or modified.

    ``fresh`` is the stored result of :func:`changed_facts`; it is read several times.

    Equals a full build over all deals at ``build``'s clock, but for the load
    columns: a row keeps them unless the load inserted it or altered one of its
    values.  The days since the last activity grow by themselves and alter nothing.

    A few columns of all deals look small next to the stored table, so joins by
    deal are told to merge; otherwise whole columns would pass through the driver.
    """
    if previous is None:
        rows, touched = fresh, None
    else:
        ids = fresh.select("opportunity_id").hint("merge")
        passed = F.datediff(F.lit(build.as_of.date()), F.col("loaded_for")).cast("bigint")
        old = previous.withColumn("days_since_last_activity", F.col("days_since_last_activity") + passed)
        rows = old.join(ids, "opportunity_id", "left_anti").select(*fresh.columns, *_RANKED).unionByName(fresh, allowMissingColumns=True)
        keys = ["account_id", "fiscal_year", "fiscal_quarter"]
        touched = fresh.select(keys).unionByName(previous.join(ids, "opportunity_id", "left_semi").select(keys))

    def again(keys: list[str], compute, columns: list[str]) -> DataFrame:
        part = rows if touched is None else _sharing(rows, touched, keys)
        return compute(_narrow(part)).select(F.col("opportunity_id").alias("_id"), F.struct(*columns).alias("_new"))

    found = [(again(["account_id"], enrich.with_account_rankings, _BY_ACCOUNT), _BY_ACCOUNT),
             (again(["fiscal_year", "fiscal_quarter"], enrich.with_quarter_totals, _BY_QUARTER), _BY_QUARTER)]
    for new, columns in found:
        joined = rows.join(new.hint("merge"), F.col("opportunity_id") == F.col("_id"), "left")
        was = {c: F.col(c) if c in rows.columns else F.lit(None) for c in columns}
        rows = joined.withColumns({c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(was[c]) for c in columns}).drop("_id", "_new")

    loaded = audit_columns(rows, "fct_opportunity", build.as_of, build.environment).select(*facts.FCT_OPPORTUNITY_COLUMNS)
    if previous is not None:
        values = [c for c in facts.FCT_OPPORTUNITY_COLUMNS if c not in (*facts.AUDIT, "days_since_last_activity")]
        before = previous.select(F.col("opportunity_id").alias("_id"), F.struct(*values).alias("_was"), F.struct("loaded_at", "loaded_date").alias("_loaded"))
        same = F.coalesce(F.struct(*values).eqNullSafe(F.col("_was")), F.lit(False))
        loaded = loaded.join(before.hint("merge"), F.col("opportunity_id") == F.col("_id"), "left").withColumns(
            {c: F.when(same, F.col("_loaded")[c]).otherwise(F.col(c)) for c in ("loaded_at", "loaded_date")})
    return loaded.select(*facts.FCT_OPPORTUNITY_COLUMNS, F.lit(build.as_of.date()).alias("loaded_for"))
