"""Outlook reports, similar accounts and accounts as they were, on small hand-built rows."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from crmstar.operators import deal_log, duplicates, history, outlook

from builders import d, money, staged, ts


def test_open_records_count_until_their_age(spark):
    deals = staged(spark, "crm_opportunity", [
        {"id": "D1", "leadsource": "Web", "createddate": ts("2024-01-01"), "isclosed": True, "closedate": d("2024-01-03")},
        {"id": "D2", "leadsource": "Web", "createddate": ts("2024-01-01 23:59:59"), "isclosed": True, "closedate": d("2024-01-06")},
        {"id": "D3", "leadsource": "Web", "createddate": ts("2024-01-29"), "isclosed": None, "closedate": d("2024-01-30")},
        {"id": "D4", "leadsource": None, "createddate": ts("2024-01-05"), "isclosed": True, "closedate": d("2024-01-01")},
        {"id": "D5", "leadsource": None, "createddate": ts("2024-01-05"), "isclosed": True, "closedate": None},
        {"id": "D6", "leadsource": None, "createddate": ts("2024-01-05"), "isclosed": True, "closedate": d("2024-03-01")}])
    rows = outlook.time_to_outcome(staged(spark, "crm_lead", []), deals, d("2024-02-01")).collect()
    assert {(r.lead_source, r.duration_days, r.at_risk, r.outcomes, round(r.open_share, 9)) for r in rows} == {
        ("Web", 2, 3, 1, round(2 / 3, 9)), ("Web", 5, 1, 1, 0.0), (None, 0, 2, 1, 0.5)}


def _log(spark, deals: list[list[str]]):
    """A change log in which every stage of every deal lasts one hour."""
    return staged(spark, "opportunity_history", [
        {"id": f"{i:05d}-{j:03d}", "opportunityid": f"D{i}", "stagename": s, "createddate": ts(f"2024-01-{1 + j // 24:02d} {j % 24:02d}:00:00")}
        for i, deal in enumerate(deals) for j, s in enumerate(deal)])


def test_stage_outlook_equals_a_simulation(spark):
    chances = {"New": [("Talk", .6), ("Closed Lost", .4)], "Talk": [("New", .3), ("Offer", .5), ("Closed Lost", .2)], "Offer": [("Closed Won", .7), ("Talk", .3)]}
    dice = random.Random(7)

    def walk(stage):
        path = [stage]
        while path[-1] in chances:
            path.append(dice.choices(*zip(*chances[path[-1]]))[0])
        return path

    deals = [walk("New") for _ in range(1500)]
    found = {r.stagename: r for r in outlook.stage_outlook(_log(spark, deals)).collect()}
    assert set(found) == set(chances)
    for stage in chances:
        paths = [walk(stage) for _ in range(20_000)]
        assert found[stage].win_probability == pytest.approx(sum(p[-1] == "Closed Won" for p in paths) / len(paths), abs=0.05)
        assert found[stage].hours_left == pytest.approx(sum(len(p) - 1 for p in paths) / len(paths), rel=0.08)


def test_dead_ends_and_repeated_changes(spark):
    deals = [["A", "A", "Closed Won", "B", "B"], ["A", "C"], ["A", "C", "D", "C"], ["A", "Closed Lost"], ["A"]]
    log = _log(spark, deals)
    rows = {tuple(r) for r in outlook.stage_outlook(log.unionByName(log)).collect()}
    assert rows == {("A", 2, 0.5, 1.5), ("B", 0, None, None), ("C", 0, None, None), ("D", 0, None, None)}
    assert outlook.stage_outlook(log.where("false")).count() == 0


def test_one_extreme_day_is_found_and_changes_no_other(spark):
    days = spark.range(200).select(F.expr("timestamp_ntz'2023-01-01' + make_dt_interval(cast(id as int))").alias("createddate"))
    each = days.withColumn("n", F.explode(F.sequence(F.lit(1), F.when(F.dayofweek("createddate") == 2, 20).otherwise(8))))
    burst = days.where("createddate = '2023-04-05'").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(50))))
    gap = each.where("createddate <> '2023-05-01'")
    rows = outlook.unusual_days({"deal": gap.unionByName(burst)}).collect()
    assert [str(r.day) for r in sorted(rows, key=lambda r: r.day) if r.is_unusual] == ["2023-04-05", "2023-05-01"]
    assert len(rows) == 200 and sum(r.created for r in rows) == gap.count() + 50
    alone = outlook.unusual_days({"case": burst}).first()
    assert (alone.created, alone.expected, alone.spread, alone.is_unusual) == (50, None, None, False)


def test_similar_names_equal_all_pairs(spark):
    dice = random.Random(3)
    words = ["global", "trading", "company", "limited", "acme", "nord", "süd", "data", "soft"]
    names = {" ".join(dice.choices(words, k=4)) for _ in range(120)}
    names |= {n[:i] + dice.choice("xyz") + n[i + 1:] for n in sorted(names) for i in [dice.randrange(len(n))]} | {"a", "ab", "abc"}
    rows = spark.createDataFrame(sorted((n, n) for n in names), "node string, name string")
    nodes = rows.select("node", duplicates.name_parts()["parts"].alias("parts"))
    found = [(frozenset((r.a, r.b)), round(r.similarity, 9)) for r in duplicates.similar_names(nodes).collect()]
    parts = {n: {f" {n} "[i:i + 3] for i in range(len(n))} for n in names}
    alike = {frozenset((a, b)): round(len(parts[a] & parts[b]) / len(parts[a] | parts[b]), 9) for a, b in itertools.combinations(names, 2)}
    wanted = {pair: s for pair, s in alike.items() if s >= 0.8}
    assert len(wanted) > 50 and dict(found) == wanted and len(found) == len(wanted)


def test_accounts_with_equal_names_share_a_group(spark):
    accounts = staged(spark, "crm_account", [{"id": i, "name": n} for i, n in [
        ("b", "ACME  Trading"), ("a", " acme trading "), ("B", "acme trading"), ("c", "Other"), ("d", " "), ("e", ""), ("f", None)]])
    found = duplicates.similar_accounts(accounts, lambda df: df.checkpoint()).collect()
    assert {tuple(r) for r in found} == {(i, "B", 3, 1.0) for i in "abB"}


def test_versions_from_extracts_equal_snapshot_runs(spark):
    rows = [("1", "x", None), ("1", "x", 5), ("1", "x", 5), ("2", "y", 1), ("2", "z", 1), ("1", "w", 5)]
    seen = [1, 2, 3, 2, 4, 4]
    extracts = spark.createDataFrame([(*r, ts(f"2023-0{m}-01")) for r, m in zip(rows, seen)], "id string, name string, size int, seen_at timestamp_ntz")
    made = history.versions_from_extracts(extracts, "id", ["name", "size"])
    stored = None
    for month in (1, 2, 3, 4):
        current = extracts.where(F.month("seen_at") == month).drop("seen_at")
        stored = history.scd2(stored, current, "id", ["name", "size"], ts(f"2023-0{month}-01"))
    columns = ["id", "name", "size", "scd_id", "valid_from", "valid_to"]
    assert sorted(map(tuple, made.select(columns).collect()), key=str) == sorted(map(tuple, stored.select(columns).collect()), key=str)


def test_version_at_a_time_equals_a_range_join(spark):
    versions = spark.createDataFrame([("h", ts(f"2023-0{m}-01"), ts(f"2023-0{m + 1}-01") if m < 8 else None, m) for m in (2, 3, 4, 5, 6, 7, 8)]
                                     + [("k", ts("2023-03-01"), None, 99)], "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, size int")
    events = spark.range(600).select("id", F.when(F.col("id") % 10 < 8, "h").when(F.col("id") % 10 == 8, "k").alias("key"),
                                     F.expr("timestamp_ntz'2023-01-20' + make_dt_interval(cast(id % 300 as int))").alias("at"))
    found = history.with_version_at(events, versions, "key", "at", {"size": "size"})
    v = versions.withColumnRenamed("key", "own")
    plain = events.join(v, (F.col("own") == F.col("key")) & (F.col("valid_from") <= F.col("at")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))), "left")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, plain.select("id", "key", "at", "size").collect()), key=str)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "NestedLoop" not in plan


def test_a_case_sees_the_deals_open_just_before_it(spark):
    # Opened on Monday with 100, raised to 150 on Wednesday, won on Friday.
    log = staged(spark, "opportunity_history", [
        {"id": i, "opportunityid": "D", "stagename": s, "amount": money(a), "createddate": ts(f"2024-01-{day:02d}")}
        for i, s, a, day in [("1", "Prospecting", 100, 1), ("2", "Prospecting", 150, 3), ("2", "Prospecting", 150, 3), ("3", "Closed Won", 150, 5)]])
    deals = staged(spark, "crm_opportunity", [{"id": "D", "accountid": "A"}])
    cases = staged(spark, "crm_case", [{"id": str(day), "accountid": a, "createddate": ts(f"2024-01-{day:02d}")}
                                       for day, a in [(1, "A"), (2, "A"), (3, "A"), (4, "A"), (6, "A"), (7, None), (8, "B")]])
    found = {r.case_id: (r.open_deals, r.open_amount) for r in deal_log.case_revenue_at_risk(cases, deals, log).collect()}
    assert found == {"1": (0, 0), "2": (1, 100), "3": (1, 100), "4": (1, 150), "6": (0, 0), "7": (0, 0), "8": (0, 0)}
