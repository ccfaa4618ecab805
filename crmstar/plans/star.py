"""The star-schema build as a lazily assembled graph of DataFrames.

``StarBuild`` reads the raw tables of one extract folder and exposes every
model (staging, enrichment, dimensions, calendar, facts) as a property.
Each model is built once per instance from the ones it depends on, so a job
that needs a fact and a dimension shares the dimension's plan with the
fact.  Nothing is computed until an action runs; Spark then prunes columns
and pushes filters down to the Parquet scans of exactly the tables used.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import AS_OF_DEFAULT
from ..operators import calendar, dimensions, enrich, facts
from ..operators.staging import ENTITIES, publish_view, stage
from ..sources.lookups import lead_status_lookup, opportunity_stage_lookup
from ..sources.raw import read_raw


class StarBuild:
    def __init__(self, spark: SparkSession, base_dir: str,
                 as_of: _dt.datetime = AS_OF_DEFAULT, environment: str = "dev",
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.as_of = as_of
        self.environment = environment
        # Replacement inputs by entity name (for example an earlier extract).
        self._overrides = dict(overrides or {})
        self._staged: dict[str, DataFrame] = {}

    # -- sources ---------------------------------------------------------
    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.base_dir, table)

    def staged(self, entity: str) -> DataFrame:
        if entity not in self._staged:
            if entity in self._overrides:
                self._staged[entity] = self._overrides[entity]
            else:
                self._staged[entity] = stage(self.raw(ENTITIES[entity].table), entity)
        return self._staged[entity]

    def publish_staging(self, entities: list[str] | None = None) -> None:
        """Expose staged tables as ``stg_<entity>`` views."""
        for e in entities or [n for n in ENTITIES if n not in ("record_type", "solution")]:
            publish_view(self.staged(e), f"stg_{e}")

    @cached_property
    def lead_statuses(self) -> DataFrame:
        return lead_status_lookup(self.spark)

    @cached_property
    def opportunity_stages(self) -> DataFrame:
        return opportunity_stage_lookup(self.spark)

    # -- enrichment: with the parents' surrogate keys, then as published ----
    @cached_property
    def opportunity_context(self) -> DataFrame:
        return enrich.opportunity_context(
            self.staged("opportunity"), self.staged("account"), self.staged("user"),
            self.staged("campaign"), self.opportunity_stages, self.as_of)

    @cached_property
    def case_context(self) -> DataFrame:
        return enrich.case_context(
            self.staged("case"), self.staged("account"), self.staged("contact"),
            self.staged("user"), self.staged("case_history"))

    @cached_property
    def lead_context(self) -> DataFrame:
        return enrich.lead_context(self.staged("lead"), self.staged("user"), self.lead_statuses)

    @cached_property
    def opportunity_enriched(self) -> DataFrame:
        return self.opportunity_context.select(*enrich.OPPORTUNITY_ENRICHED_COLUMNS)

    @cached_property
    def case_enriched(self) -> DataFrame:
        return self.case_context.select(*enrich.CASE_ENRICHED_COLUMNS)

    @cached_property
    def lead_enriched(self) -> DataFrame:
        return self.lead_context.select(*enrich.LEAD_ENRICHED_COLUMNS)

    # -- facts reduced to what the record itself says: no joins, no windows --
    @cached_property
    def deals(self) -> DataFrame:
        return facts.deal_facts(enrich.deal_columns(self.staged("opportunity"), self.as_of))

    @cached_property
    def cases(self) -> DataFrame:
        return facts.case_facts(enrich.case_columns(self.staged("case")))

    @cached_property
    def leads(self) -> DataFrame:
        return facts.lead_facts(enrich.lead_columns(self.staged("lead")))

    @cached_property
    def accounts(self) -> DataFrame:
        return dimensions.account_columns(self.staged("account"))

    @cached_property
    def campaigns(self) -> DataFrame:
        return dimensions.campaign_columns(self.staged("campaign"))

    @cached_property
    def users(self) -> DataFrame:
        """Display names of users, as in the user dimension."""
        return dimensions.user_names(self.staged("user"))

    # -- dimensions ------------------------------------------------------
    @cached_property
    def dim_account(self) -> DataFrame:
        return dimensions.dim_account(self.staged("account"), self.staged("user"))

    @cached_property
    def dim_contact(self) -> DataFrame:
        return dimensions.dim_contact(self.staged("contact"), self.staged("account"))

    @cached_property
    def dim_user(self) -> DataFrame:
        return dimensions.dim_user(self.staged("user"), self.staged("user_role"), self.as_of)

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return dimensions.dim_campaign(self.staged("campaign"), self.staged("user"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.staged("product"), self.staged("pricebook_entry"))

    @cached_property
    def dim_date(self) -> DataFrame:
        """The calendar with the number of deals, leads and cases created each day."""
        return calendar.with_daily_activity(calendar.dim_date(self.spark),
                                            self.staged("opportunity"), self.staged("lead"),
                                            self.staged("case"))

    # -- facts -----------------------------------------------------------
    @cached_property
    def fct_opportunity(self) -> DataFrame:
        return facts.fct_opportunity(self.opportunity_context, self.as_of, self.environment)

    @cached_property
    def fct_case(self) -> DataFrame:
        return facts.fct_case(self.case_context, self.as_of, self.environment)

    @cached_property
    def fct_lead(self) -> DataFrame:
        return facts.fct_lead(self.lead_context, self.as_of, self.environment)

    @cached_property
    def fct_opportunity_stage_history(self) -> DataFrame:
        return facts.fct_opportunity_stage_history(
            self.staged("opportunity_history"), self.staged("opportunity"),
            self.staged("account"), self.as_of, self.environment)

    # Model name -> DataFrame, as written by a full build.
    TABLES = (
        "int_opportunity_enriched", "int_case_enriched", "int_lead_enriched",
        "dim_account", "dim_contact", "dim_user", "dim_campaign", "dim_product", "dim_date",
        "fct_opportunity", "fct_case", "fct_lead", "fct_opportunity_stage_history",
    )

    def table(self, name: str) -> DataFrame:
        if name.startswith("int_"):
            return getattr(self, name[len("int_"):])
        return getattr(self, name)
