"""Hierarchy walks: top-level parents of accounts and totals of management teams.

The walk uses pointer doubling instead of one hop per round: each round
replaces every account's pointer by its pointer's pointer and adds the hop
counts, so a chain of length L resolves in about log2(L) rounds.  Each round
is one join of the pointer table with itself on a unique key; the table is
checkpointed to the shared folder after every round, which keeps the plan
short and lets a lost executor recompute only the last round.

Descendant counts use the same doubling: with g_k(a) the number of accounts
less than 2^k levels below ``a`` (``a`` included), g_{k+1}(a) adds g_k(b)
over the accounts ``b`` whose ancestor 2^k levels up is ``a`` -- one grouped
sum per round, never a list of ancestor pairs.

An account whose chain revisits an account (a cycle), or leads into one, gets
NULL parent and depth and counts for no ancestor.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and start a fresh plan."""
    return df.checkpoint(eager=True)


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``id`` with every other column summed over the node and all nodes below it.

    ``up`` holds the parent's id, NULL at the top; there must be no cycle.
    """
    sums = [f for f in nodes.schema.fields if f.name not in ("id", "up")]
    while True:
        below = nodes.where("up is not null").groupBy(F.col("up").alias("_below")).agg(
            *[F.sum(f.name).alias(f"_{f.name}") for f in sums])
        above = nodes.select(F.col("id").alias("_above"), F.col("up").alias("_up"))
        nodes = _cut(nodes.join(below, nodes.id == below._below, "left")
                     .join(above, nodes.up == above._above, "left").select(
            "id", F.col("_up").alias("up"),
            *[(F.col(f.name) + F.coalesce(f"_{f.name}", F.lit(0))).cast(f.dataType).alias(f.name) for f in sums]))
        if nodes.where("up is not null").isEmpty():
            return nodes.drop("up")


def _cycles(edges: DataFrame) -> DataFrame:
    """``member, cycle`` for every id on a cycle of ``edges`` (id, parent); the cycle is its smallest id."""
    rounds = math.ceil(math.log2(max(edges.count(), 2))) + 1
    walk = edges.select("id", F.col("parent").alias("up"), F.col("id").alias("low"))
    for _ in range(rounds):
        if walk.where("up is not null").isEmpty():
            break
        ahead = walk.select(F.col("id").alias("_id"), F.col("up").alias("_up"), F.col("low").alias("_low"))
        walk = _cut(walk.join(ahead, walk.up == ahead._id, "left").select(
            "id", F.col("_up").alias("up"), F.least("low", "_low").alias("low")))
    # After more hops than there are ids, every chain that has not ended stands on a cycle.
    reached = walk.where("up is not null").select(F.col("up").alias("member")).distinct()
    return reached.join(walk, reached.member == walk.id).select("member", F.col("low").alias("cycle"))


def team_rollup(user: DataFrame, opp: DataFrame) -> DataFrame:
    """Team size and open and won deals of every user and all who report to them, at any distance.

    Users whose managers form a cycle all report to each other: the cycle is
    treated as one node of the tree.
    """
    users = user.select(F.col("user_id").alias("id"), "managerid")
    known = users.select(F.col("id").alias("parent"))
    edges = _cut(users.join(known, (users.managerid == known.parent) & (users.managerid != users.id), "left")
                 .select("id", "parent"))
    cycles = _cycles(edges)
    heads = cycles.select(F.col("member").alias("_head"), F.col("cycle").alias("_head_cycle"))
    amount, flags = F.coalesce("amount", F.lit(0)), {"open": F.col("isclosed") == F.lit(False), "won": F.col("iswon")}
    deals = opp.groupBy("ownerid").agg(
        *[F.count(F.when(c, 1)).alias(f"{n}_deals") for n, c in flags.items()],
        *[F.sum(F.when(c, amount)).cast("decimal(28,2)").alias(f"{n}_amount") for n, c in flags.items()])
    totals = ["open_deals", "open_amount", "won_deals", "won_amount"]
    members = _cut(edges.join(cycles, edges.id == cycles.member, "left").join(heads, edges.parent == heads._head, "left")
                   .join(deals, edges.id == deals.ownerid, "left").select(
        "id", F.coalesce("cycle", "id").alias("node"),
        F.when(F.col("cycle").isNull(), F.coalesce("_head_cycle", "parent")).alias("up"),
        F.lit(1).cast("bigint").alias("team_size"),
        *[F.coalesce(t, F.lit(0)).cast(deals.schema[t].dataType).alias(t) for t in totals]))
    nodes = members.groupBy(F.col("node").alias("_node")).agg(
        F.max("up").alias("up"), F.sum("team_size").alias("team_size"),
        *[F.sum(t).cast(deals.schema[t].dataType).alias(t) for t in totals]).withColumnRenamed("_node", "id")
    sums = subtree_sums(nodes).withColumnRenamed("id", "_id")
    return members.select(F.col("id").alias("user_id"), "node").join(sums, F.col("node") == F.col("_id")).select(
        "user_id", "team_size", *totals)


def account_ultimate_parent(account: DataFrame, id_col: str = "account_id",
                            parent_col: str = "parentid") -> DataFrame:
    """One row per account: ultimate_parent_id, depth, descendant_count."""
    spark = account.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        from ..session import shared_dir
        shared_dir(spark)

    nodes = account.select(F.col(id_col).alias("id"), F.col(parent_col).alias("raw_parent"))
    ids = nodes.select(F.col("id").alias("_pid")).distinct()
    # A parent counts only when it is an account; otherwise the account is a root.
    edges = nodes.join(ids, nodes.raw_parent == ids._pid, "left").select(
        "id", F.col("_pid").alias("parent"))
    edges = _cut(edges)
    n_nodes = edges.count()
    max_rounds = max(1, math.ceil(math.log2(max(n_nodes, 2)))) + 1

    # Phase 1: resolve every chain to its root.
    state = edges.select("id", F.col("parent").alias("anc"),
                         F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0))
                         .cast("bigint").alias("dist"))
    # After round r every acyclic chain of depth <= 2**r is resolved.  An
    # unresolved acyclic account of depth D has D - 2**r unresolved accounts
    # on its own chain, so once the unresolved count is <= 2**r one more round
    # resolves every acyclic chain and whatever remains lies on or leads into
    # a cycle.
    last_round = False
    for r in range(1, max_rounds + 1):
        nxt = state.select(F.col("id").alias("_nid"), F.col("anc").alias("_nanc"),
                           F.col("dist").alias("_ndist"))
        j = state.join(nxt, state.anc == nxt._nid, "left")
        pending = F.col("_nanc").isNotNull()
        state = _cut(j.select(
            "id",
            F.when(pending, F.col("_nanc")).otherwise(F.col("anc")).alias("anc"),
            F.when(pending, F.col("dist") + F.col("_ndist")).otherwise(F.col("dist")).alias("dist"),
        ))
        if last_round:
            break
        probe = state.select(F.col("id").alias("_pid2"), F.col("anc").alias("_panc"))
        unresolved = state.join(probe, state.anc == probe._pid2, "inner").where(
            F.col("_panc").isNotNull()).count()
        if unresolved == 0:
            break
        last_round = unresolved <= 2 ** r
    probe = state.select(F.col("id").alias("_pid2"), F.col("anc").alias("_panc"))
    resolved = state.join(probe, state.anc == probe._pid2, "left").select(
        "id", "anc", "dist", (F.col("anc").isNotNull() & F.col("_panc").isNotNull()).alias("cyclic"))
    resolved = _cut(resolved)

    # Phase 2: subtree sizes over the acyclic accounts.
    acyclic = resolved.where(~F.col("cyclic")).select("id")
    jump = subtree_sums(edges.join(acyclic, "id", "left_semi").select(
        "id", F.col("parent").alias("up"), F.lit(1).cast("bigint").alias("g")))

    out = resolved.join(jump.select(F.col("id").alias("_gid"), "g"),
                        resolved.id == F.col("_gid"), "left")
    return out.select(
        F.col("id").alias("account_id"),
        F.when(F.col("cyclic"), F.lit(None))
        .otherwise(F.coalesce(F.col("anc"), F.col("id"))).alias("ultimate_parent_id"),
        F.when(F.col("cyclic"), F.lit(None)).otherwise(F.col("dist")).cast("bigint").alias("depth"),
        F.coalesce(F.col("g") - 1, F.lit(0)).cast("bigint").alias("descendant_count"),
    )
