"""Type 2 history (snapshots) of accounts and deals.

Each run compares the current rows with the open version of every key on
the tracked columns, NULL-safely (NULL to a value is a change).  A change
closes the open version at the run's clock and opens a new one; a new key
opens its first version; a key that disappears stays open; differences in
untracked columns alone write nothing.  Values are compared rather than
modification stamps, because system events touch the stamps without
changing anything a report reads.

The open versions and the current rows meet in one full outer join on the
key, and each joined row emits zero, one or two versions, so the whole
history is rewritten in a single pass without any per-key state on the
driver.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]

SNAPSHOT_ACCOUNT_COLUMNS = [
    "account_id", "name", "type", "industry", "rating", "annualrevenue", "numberofemployees",
    "ownership", "billingcity", "billingstate", "billingcountry", "sla__c",
    "slaexpirationdate__c", "active__c", "customerpriority__c", "ownerid", "createddate",
    "lastmodifieddate",
]
ACCOUNT_TRACKED = ["name", "industry", "type", "rating", "annualrevenue", "numberofemployees",
                   "sla__c", "active__c", "customerpriority__c"]

SNAPSHOT_OPPORTUNITY_COLUMNS = [
    "opportunity_id", "accountid", "ownerid", "campaignid", "opportunity_name", "stagename",
    "amount", "probability", "expectedrevenue", "closedate", "forecastcategory",
    "forecastcategoryname", "isclosed", "iswon", "leadsource", "opportunity_type",
    "fiscalyear", "fiscalquarter", "createddate", "lastmodifieddate",
]
OPPORTUNITY_TRACKED = ["stagename", "amount", "probability", "closedate", "forecastcategory",
                       "isclosed", "iswon"]


def scd2(history: DataFrame | None, current: DataFrame, key: str, tracked: list[str],
         as_of: _dt.datetime) -> DataFrame:
    """Next state of a Type 2 history table given the current rows."""
    cols = current.columns
    clock = F.lit(as_of).cast("timestamp_ntz")
    scd_id = F.md5(F.concat_ws("|", F.col(key).cast("string"), F.lit(as_of.isoformat())))

    def opened(df: DataFrame) -> DataFrame:
        return df.withColumns({"scd_id": scd_id, "updated_at": clock, "valid_from": clock,
                               "valid_to": F.lit(None).cast("timestamp_ntz")})

    if history is None:
        return opened(current).select(*cols, *VERSION_COLUMNS)

    stored = history.select(*cols, *VERSION_COLUMNS)
    closed_before = stored.where(F.col("valid_to").isNotNull())
    open_now = stored.where(F.col("valid_to").isNull())

    o = open_now.select(*[F.col(c).alias(f"o_{c}") for c in cols + VERSION_COLUMNS])
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in cols])
    j = o.join(c, o[f"o_{key}"] == c[f"c_{key}"], "full_outer")
    has_o = F.col(f"o_{key}").isNotNull()
    has_c = F.col(f"c_{key}").isNotNull()
    same = reduce(lambda a, b: a & b,
                  [F.col(f"o_{t}").eqNullSafe(F.col(f"c_{t}")) for t in tracked])
    changed = has_o & has_c & ~same

    old_version = F.struct(
        *[F.col(f"o_{x}").alias(x) for x in cols],
        F.col("o_scd_id").alias("scd_id"), F.col("o_updated_at").alias("updated_at"),
        F.col("o_valid_from").alias("valid_from"),
        F.when(changed, clock).otherwise(F.col("o_valid_to")).alias("valid_to"))
    new_version = F.struct(
        *[F.col(f"c_{x}").alias(x) for x in cols],
        F.md5(F.concat_ws("|", F.col(f"c_{key}").cast("string"), F.lit(as_of.isoformat())))
        .alias("scd_id"),
        clock.alias("updated_at"), clock.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    versions = F.array(F.when(has_o, old_version),
                       F.when(has_c & (~has_o | changed), new_version))
    rewritten = (j.select(F.explode(versions).alias("_v")).where(F.col("_v").isNotNull())
                 .select("_v.*"))
    return closed_before.unionByName(rewritten)


def versions_from_extracts(extracts: DataFrame, key: str, tracked: list[str], seen_at: str = "seen_at") -> DataFrame:
    """Type 2 history of many past extracts in one pass, as if :func:`scd2` had run on each.

    ``extracts`` holds the rows of each extract with the time at which it was
    taken in ``seen_at``.  An extract may leave out rows that are as before.  A key has at
    most one row for each extract, so a window over a key stays small.
    """
    cols = [c for c in extracts.columns if c != seen_at]
    by_key = Window.partitionBy(key).orderBy(seen_at)
    values = F.struct(*tracked)
    opened = extracts.withColumn("_before", F.lag(values).over(by_key)).where(
        F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    stamp = F.date_format(seen_at, "yyyy-MM-dd'T'HH:mm:ss")
    return opened.select(*cols, F.md5(F.concat_ws("|", F.col(key).cast("string"), stamp)).alias("scd_id"), F.col(seen_at).alias("updated_at"),
                         F.col(seen_at).alias("valid_from"), F.lead(seen_at).over(by_key).alias("valid_to"))


def with_version_at(events: DataFrame, versions: DataFrame, key: str, at: str, columns: dict[str, str]) -> DataFrame:
    """``events`` with columns of the version that was valid for ``key`` at the time ``at``.

    ``columns`` gives the new names by those in ``versions``.  They are NULL where no
    version was valid then.  The versions of a key, at most one for each
    snapshot run, travel as one row: events are joined to them by equality and
    search them in place.  So no event meets more than one row, and a join
    splits the events of a hot key over tasks.
    """
    wanted = ["valid_from", "valid_to", *(c for c in columns if c not in ("valid_from", "valid_to"))]
    lists = versions.groupBy(F.col(key).alias("_key")).agg(F.collect_list(F.struct(*wanted)).alias("_versions"))
    valid = F.filter("_versions", lambda v: (v["valid_from"] <= F.col(at)) & (v["valid_to"].isNull() | (F.col(at) < v["valid_to"])))
    found = events.join(lists, F.col(key) == F.col("_key"), "left").withColumn("_version", F.get(valid, F.lit(0)))
    return found.select(*events.columns, *[F.col("_version")[c].alias(name) for c, name in columns.items()])


def stage_history_point_in_time(history: DataFrame, opportunity: DataFrame, versions: DataFrame) -> DataFrame:
    """Every recorded deal change with its account as it was at that time."""
    deals = opportunity.select(F.col("opportunity_id").alias("_deal"), F.col("accountid").alias("account_id"))
    changes = history.join(deals, F.col("opportunityid") == F.col("_deal"), "left").select(
        "opportunity_history_id", F.col("opportunityid").alias("opportunity_id"), F.col("stagename").alias("to_stage"),
        F.col("createddate").alias("created_at"), "account_id")
    return with_version_at(changes, versions, "account_id", "created_at", {
        "valid_from": "account_valid_from", "name": "account_name", "industry": "account_industry",
        "rating": "account_rating", "annualrevenue": "account_revenue"})


def snapshot_account(history: DataFrame | None, account: DataFrame,
                     as_of: _dt.datetime) -> DataFrame:
    """Type 2 history of staged accounts on their tracked columns."""
    current = account.select(*SNAPSHOT_ACCOUNT_COLUMNS)
    return scd2(history, current, "account_id", ACCOUNT_TRACKED, as_of)


def snapshot_opportunity(history: DataFrame | None, opportunity: DataFrame,
                         as_of: _dt.datetime) -> DataFrame:
    """Type 2 history of staged deals on stage, amount, probability, dates and outcome."""
    current = opportunity.select(
        "opportunity_id", "accountid", "ownerid", "campaignid",
        F.col("name").alias("opportunity_name"), "stagename", "amount", "probability",
        "expectedrevenue", "closedate", "forecastcategory", "forecastcategoryname",
        "isclosed", "iswon", "leadsource", F.col("type").alias("opportunity_type"),
        "fiscalyear", "fiscalquarter", "createddate", "lastmodifieddate")
    return scd2(history, current, "opportunity_id", OPPORTUNITY_TRACKED, as_of)
