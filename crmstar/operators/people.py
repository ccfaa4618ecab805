"""Identity resolution: which leads and contacts are the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import component_roots


def resolve_people(lead: DataFrame, contact: DataFrame) -> DataFrame:
    """Every lead and contact with the id and size of the person it belongs to.

    Records are linked by equal e-mail addresses (without outer spaces, in
    lower case) and by a lead's conversion to a contact.  Each address links its
    records to the smallest of them, so a shared address never makes pairs.
    """
    def records(df: DataFrame, kind: str, key: str) -> DataFrame:
        return df.select(F.lit(kind).alias("record_kind"), F.col(key).alias("record_id"),
                         F.concat(F.lit(f"{kind}:"), F.col(key)).alias("record"),
                         F.nullif(F.lower(F.trim("email")), F.lit("")).alias("email"))

    people = records(lead, "lead", "lead_id").unionByName(records(contact, "contact", "contact_id"))
    first = people.where("email is not null").groupBy("email").agg(F.min("record").alias("b"))
    by_email = people.join(first, "email").select(F.col("record").alias("a"), "b")
    converted = lead.join(contact.select("contact_id"), F.col("convertedcontactid") == F.col("contact_id")).select(
        F.concat(F.lit("lead:"), "lead_id").alias("a"), F.concat(F.lit("contact:"), "contact_id").alias("b"))
    roots = component_roots(by_email.unionByName(converted), lambda links: links.checkpoint())
    found = people.join(roots, people.record == roots.node, "left").select(
        "record_kind", "record_id", F.coalesce("root", "record").alias("person_id"))
    sizes = found.groupBy("person_id").agg(F.count(F.lit(1)).alias("record_count"))
    return found.join(sizes, "person_id").select("record_kind", "record_id", "person_id", "record_count")
