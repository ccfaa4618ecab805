"""Publishing tables to the catalog with their documentation.

``publish_table`` writes a DataFrame as an external Parquet table at a given
location, stores column descriptions in the table schema and the table
description as its comment, so analysts see the documentation where they
query (``DESCRIBE TABLE``, ``SHOW TABLE EXTENDED``).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Table descriptions.
TABLE_DOCS: dict[str, str] = {
    "stg_account": "Raw accounts as landed, key renamed to account_id.",
    "stg_opportunity": "Raw deals as landed, key renamed to opportunity_id.",
    "stg_lead": "Raw leads as landed, key renamed to lead_id.",
    "stg_case": "Raw support cases as landed, key renamed to case_id.",
    "int_opportunity_enriched": "Every deal with account, owner, campaign and stage context, "
                                "outcome, size band, durations and per-account and per-quarter windows.",
    "int_case_enriched": "Every support case with status-history summary, parents, resolution "
                         "time, SLA outcome and per-account case load.",
    "int_lead_enriched": "Every lead with owner and status context, lifecycle, conversion time, "
                         "flags and per-owner, per-company and per-segment windows.",
    "dim_account": "Account dimension, one row per account.",
    "dim_contact": "Contact dimension, one row per contact.",
    "dim_user": "User dimension, one row per user.",
    "dim_campaign": "Campaign dimension, one row per campaign.",
    "dim_product": "Product dimension with live list-price statistics.",
    "dim_date": "Calendar, one row per day.",
    "fct_opportunity": "Deal fact, one row per deal, with dimension keys.",
    "fct_case": "Case fact, one row per support case, with dimension keys.",
    "fct_lead": "Lead fact, one row per lead, with the owner key and conversion rate.",
    "fct_opportunity_stage_history": "One row per recorded deal change.",
}

# Column descriptions beyond those in columns.txt, shared by every table that carries the column.
COLUMN_DOCS: dict[str, str] = {
    "account_id": "Account natural id.",
    "opportunity_id": "Deal natural id.",
    "lead_id": "Lead natural id.",
    "case_id": "Support case natural id.",
    "contact_id": "Contact natural id.",
    "user_id": "User natural id.",
    "campaign_id": "Campaign natural id.",
    "product_id": "Product natural id.",
    "account_sk": "MD5 surrogate key of the account; NULL when the account is unknown.",
    "owner_sk": "Surrogate key of the owning user; NULL for queues and unknown ids.",
    "campaign_sk": "Surrogate key of the campaign; NULL when unknown.",
    "contact_sk": "Surrogate key of the contact; NULL when unknown.",
    "amount": "Deal amount in account currency.",
    "isdeleted": "Soft-delete flag as landed; deleted rows are kept.",
    "systemmodstamp": "Load stamp of the record.",
    "createddate": "Creation time, zone-less.",
    "lastmodifieddate": "Last modification time, zone-less.",
    "opportunity_outcome": "Won, Lost or Open, from the won and closed flags.",
    "deal_size_category": "Large, Medium, Small or Unknown by amount.",
    "pipeline_phase": "Early, Mid, Late or Closed, from the stage lookup.",
    "hours_to_resolve": "Clock hours from creation to closing.",
    "resolution_speed": "Fast, Normal, Slow, or Open when there is no duration.",
    "lead_lifecycle_stage": "Converted, Deleted or Active.",
    "loaded_at": "Run clock of the build that wrote the row.",
    "model_name": "Name of the model that wrote the row.",
    "environment": "Environment of the build that wrote the row.",
    "loaded_date": "Date of the run clock.",
}


_ADDRESS = {"street": "Street and number", "city": "City", "state": "State or province", "postalcode": "Postal code", "country": "Country",
            "latitude": "Latitude", "longitude": "Longitude", "geocodeaccuracy": "Accuracy of the coordinates"}
_ADDRESS_OF = {"billing": "the billing address", "shipping": "the shipping address", "mailing": "the mailing address",
               "accountbilling": "the account's billing address", "": "the address"}


def _plain(name: str) -> str:
    return re.sub(r"[_ ]", "", name.removesuffix("__c"))


@cache
def _listed() -> dict[str, str]:
    lines = (Path(__file__).parent / "columns.txt").read_text(encoding="utf-8").splitlines()
    listed = (line.partition(": ") for line in lines if line and not line.startswith("#"))
    return {_plain(name): text for name, _, text in listed} | {_plain(name): text for name, text in COLUMN_DOCS.items()}


def describe_column(name: str) -> str | None:
    """Description of a published column, None if it has none."""
    plain = _plain(name)
    if plain in _listed():
        return _listed()[plain]
    if plain.startswith("prioryear") and (text := describe_column(plain.removeprefix("prioryear"))):
        return f"{text.rstrip('.')}, for the same date a year earlier."
    address = re.fullmatch(rf"({'|'.join(_ADDRESS_OF)})({'|'.join(_ADDRESS)})", plain)
    return f"{_ADDRESS[address[2]]} of {_ADDRESS_OF[address[1]]}." if address else None


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(df: DataFrame, name: str, path: str, database: str | None = None,
                  table_comment: str | None = None,
                  column_comments: dict[str, str] | None = None,
                  database_location: str | None = None) -> str:
    """Write ``df`` to ``path`` as table ``[database.]name`` with its descriptions.

    Returns the qualified table name.  An existing catalog entry of that name
    changes once the new data is complete, so a failed write leaves the old
    table readable.  With the same columns it is moved to the new data in one step;
    with others it is dropped and created again, which leaves its files alone.  ``path``
    must not hold data yet, so nothing already stored is ever overwritten.  A
    new database is created at ``database_location`` when given (otherwise in
    the session's warehouse folder).
    """
    spark = df.sparkSession
    docs = {c: text for c in df.columns if (text := describe_column(c))} if column_comments is None else column_comments
    if database:
        where = f" LOCATION {_quote(database_location)}" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
    cols = [F.col(f"`{c}`").alias(c, metadata={"comment": docs[c]}) if c in docs
            else F.col(f"`{c}`") for c in df.columns]
    documented = df.select(*cols)
    documented.write.mode("errorifexists").parquet(path)
    comment = TABLE_DOCS.get(name) if table_comment is None else table_comment
    if spark.catalog.tableExists(qualified):
        known = spark.table(qualified).schema
        if [(f.name, f.dataType, f.metadata) for f in known] == [(f.name, f.dataType, f.metadata) for f in documented.schema]:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_quote(path)}")  # one step: readers find the old data or the new
            spark.catalog.refreshTable(qualified)
            return qualified
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(qualified, path, "parquet", documented.schema, comment)
    return qualified


def publish_latest(spark: SparkSession, path: str, name: str, database: str, database_location: str) -> None:
    """Point the view ``database.name`` at the Parquet data in ``path``, in one step."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote(database_location)}")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}`")
