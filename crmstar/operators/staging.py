"""Staging: raw tables exposed under stable names with their key renamed.

Staging does nothing else on purpose: no cast, trim, filter or
de-duplication.  Soft-deleted rows, orphans, repeated history rows and odd
picklist values all stay, because every later check and model must see the
extract as it landed.  The result is a lazy projection, so a later model
that reads three columns makes the Parquet scan decode three columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Entity:
    name: str        # logical entity, used in view names (stg_<name>)
    table: str       # raw table name
    key: str         # staged key column (renamed from ``id``)


ENTITIES: dict[str, Entity] = {e.name: e for e in [
    Entity("account", "crm_account", "account_id"),
    Entity("campaign", "campaign", "campaign_id"),
    Entity("case", "crm_case", "case_id"),
    Entity("case_history", "case_history", "case_history_id"),
    Entity("contact", "crm_contact", "contact_id"),
    Entity("lead", "crm_lead", "lead_id"),
    Entity("opportunity", "crm_opportunity", "opportunity_id"),
    Entity("opportunity_history", "opportunity_history", "opportunity_history_id"),
    Entity("pricebook_entry", "pricebook_entry", "pricebook_entry_id"),
    Entity("product", "product", "product_id"),
    Entity("user", "crm_user", "user_id"),
    Entity("user_role", "user_role", "user_role_id"),
    Entity("record_type", "record_type", "record_type_id"),
    Entity("solution", "solution", "solution_id"),
]}

BY_TABLE: dict[str, Entity] = {e.table: e for e in ENTITIES.values()}


def stage(raw: DataFrame, entity: str) -> DataFrame:
    """Rename ``id`` to the entity key; every other column passes through in order."""
    key = ENTITIES[entity].key
    return raw.withColumnRenamed("id", key)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staged result to SQL under ``name`` (session-scoped view)."""
    df.createOrReplaceTempView(name)
    return df


def stage_and_publish(raw: DataFrame, entity: str) -> DataFrame:
    return publish_view(stage(raw, entity), f"stg_{entity}")
