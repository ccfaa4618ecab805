"""Companies entered more than once under equal or similar names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import component_roots


def name_parts(name: str = "name") -> dict:
    """Columns ``plain`` (the name to compare) and ``parts`` (its different sequences of three characters)."""
    plain = F.regexp_replace(F.trim(F.lower(name)), " +", " ")
    padded = F.concat(F.lit(" "), plain, F.lit(" "))
    parts = F.transform(F.sequence(F.lit(1), F.char_length(plain)), lambda i: F.substring(padded, i, F.lit(3)))
    return {"plain": plain, "parts": F.when(plain != "", F.array_distinct(parts))}


def similar_names(names: DataFrame, percent: int = 80) -> DataFrame:
    """``a, b, similarity`` for every two rows of ``names`` (``node, parts``) that share enough parts.

    Similarity is the number of shared parts over that of all different parts of
    both.  Nothing is missed and few pairs are compared: two such names must
    share one of the rarest parts of each, and their numbers of parts must be
    close.  Parts that very many names have are among the rarest of hardly any.
    """
    each = names.select("node", F.explode("parts").alias("part"))
    spread = each.join(each.groupBy("part").agg(F.count(F.lit(1)).alias("names")), "part")
    ranked = spread.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("names", "part"))).alias("ranked")).select(
        "node", F.size("ranked").alias("n"), F.transform("ranked", lambda r: r["part"]).alias("parts"))
    needed = lambda n: F.floor((n * percent + 99) / 100).cast("int")  # rounded up
    rare = ranked.select("node", "n", "parts", F.explode(F.slice("parts", F.lit(1), F.col("n") - needed(F.col("n")) + 1)).alias("part"))
    longer = rare.withColumn("m", F.explode(F.sequence(needed(F.col("n")), F.col("n"))))
    shorter = rare.select(F.col("node").alias("other"), F.col("n").alias("m"), F.col("parts").alias("other_parts"), "part")
    # Several rare parts may be shared: only the first one counts, so no pair comes twice.
    shared = F.array_intersect("parts", "other_parts")
    pairs = longer.join(shorter, ["part", "m"]).where((F.col("m") < F.col("n")) | (F.col("node") > F.col("other"))).withColumn("shared", shared)
    both = F.size("shared")
    alike = pairs.where((F.get("shared", F.lit(0)) == F.col("part")) & (both * 100 >= (F.col("n") + F.col("m") - both) * percent))
    return alike.select(F.col("node").alias("a"), F.col("other").alias("b"), (both / (F.col("n") + F.col("m") - both)).alias("similarity"))


def similar_accounts(account: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Accounts with an equal or similar name elsewhere, in groups connected by such names.

    Equal names are one node, so thousands of equal ones are never paired.
    ``keep`` stores a step in a shared folder and gives it back.
    """
    named = keep(account.select("account_id", *[c.alias(n) for n, c in name_parts().items()]).where("parts is not null"))
    nodes = named.groupBy("plain").agg(F.min("account_id").alias("node"), F.count(F.lit(1)).alias("same"), F.first("parts").alias("parts"))
    nodes = keep(nodes)
    links = keep(similar_names(nodes))
    roots = component_roots(links.select("a", "b"), keep)
    best = links.select(F.explode(F.array("a", "b")).alias("node"), "similarity").groupBy("node").agg(F.max("similarity").alias("best"))
    grouped = (nodes.join(best, "node", "left").where("same > 1 or best is not null").join(roots, "node", "left")
               .select("plain", "same", F.coalesce("root", "node").alias("group_id"), F.when(F.col("same") > 1, 1.0).otherwise(F.col("best")).alias("best_similarity")))
    sizes = grouped.groupBy("group_id").agg(F.sum("same").alias("group_size"))
    return named.join(grouped.join(sizes, "group_id"), "plain").select("account_id", "group_id", "group_size", "best_similarity")
