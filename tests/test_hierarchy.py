"""Hierarchy walk against a direct one-hop-at-a-time walk."""

from __future__ import annotations

from crmstar.operators.hierarchy import account_ultimate_parent
from crmstar.plans.star import StarBuild

from builders import staged


def brute_force(pairs: dict[str, str | None]):
    out = {}
    for start in pairs:
        seen, node, hops = [start], start, 0
        cyclic = False
        while pairs.get(node) is not None and pairs[node] in pairs:
            node = pairs[node]
            hops += 1
            if node in seen:
                cyclic = True
                break
            seen.append(node)
        out[start] = (None, None, seen) if cyclic else (node, hops, seen)
    desc = {a: 0 for a in pairs}
    for a, (top, _, chain) in out.items():
        if top is not None:
            for anc in chain[1:]:
                desc[anc] += 1
    return {a: (top, hops, desc[a]) for a, (top, hops, _) in out.items()}


def _check(spark, account):
    got = {r.account_id: (r.ultimate_parent_id, r.depth, r.descendant_count)
           for r in account_ultimate_parent(account).collect()}
    pairs = {r.account_id: r.parentid for r in account.select("account_id", "parentid").collect()}
    assert got == brute_force(pairs)


def test_tree_with_cycle_and_unknown_parent(spark):
    # Made-up ids: a chain, a branch, an unknown parent and a two-account cycle with a tail.
    parents = {"A": None, "B": "A", "C": "B", "D": "C", "E": "B", "F": "Z404",
               "X": "Y", "Y": "X", "T": "X"}
    account = staged(spark, "crm_account", [{"id": k, "parentid": v, "name": k}
                                            for k, v in parents.items()])
    _check(spark, account)


def test_extract_hierarchy(spark, sf001):
    _check(spark, StarBuild(spark, sf001).staged("account"))


def test_odd_extract_hierarchy(spark, odd_dir):
    _check(spark, StarBuild(spark, odd_dir).staged("account"))
