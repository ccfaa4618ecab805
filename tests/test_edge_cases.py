"""Hand-worked edge cases of the derived columns, windows and reports.

Every row here (names, e-mails, phone numbers, ids) is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crmstar import AS_OF_DEFAULT
from crmstar.functions.columns import pct, surrogate_key
from crmstar.operators import dimensions, enrich, facts, reports
from crmstar.sources.lookups import lead_status_lookup, opportunity_stage_lookup

from builders import d, money, staged, ts


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_surrogate_key_is_lowercase_md5(spark):
    row = spark.range(1).select(surrogate_key(F.lit("abc")).alias("k")).first()
    assert row.k == "900150983cd24fb0d6963f7d28e17f72"


def test_pct_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (-1, 8), (5, 0), (None, 4)], "n long, d long")
    got = [r.p for r in df.select(pct("n", "d").alias("p")).collect()]
    assert got == [1.01, 33.33, -12.5, None, None]


def _opp_context(spark):
    user = staged(spark, "crm_user", [{"id": "U1", "firstname": "Ada", "lastname": "Ng"}])
    account = staged(spark, "crm_account", [{"id": "A1", "name": "Acme"}])
    campaign = staged(spark, "campaign", [{"id": "G1", "name": "Launch"}])
    return account, user, campaign, opportunity_stage_lookup(spark)


def test_deal_bands_outcomes_and_unit_price(spark):
    amounts = [100000, 99999.99, 10000, 0.01, 0, -5, None]
    rows = [{"id": f"O{i}", "accountid": "A1", "ownerid": "U1", "amount": money(a),
             "createddate": ts("2023-01-01 10:00:00"), "closedate": d("2023-01-05"),
             "totalopportunityquantity": 4.0}
            for i, a in enumerate(amounts)]
    rows[0].update(iswon=True, isclosed=False)
    rows[1].update(iswon=False, isclosed=True)
    rows[2].update(totalopportunityquantity=0.0)
    rows[3].update(totalopportunityquantity=None)
    opp = staged(spark, "crm_opportunity", rows)
    out = _by(enrich.opportunity_enriched(opp, *_opp_context(spark), AS_OF_DEFAULT), "opportunity_id")
    bands = [out[f"O{i}"].deal_size_category for i in range(len(amounts))]
    assert bands == ["Large", "Medium", "Medium", "Small", "Unknown", "Unknown", "Unknown"]
    assert [out[f"O{i}"].is_large_deal for i in range(3)] == [True, False, False]
    assert out["O6"].is_large_deal is False
    assert (out["O0"].opportunity_outcome, out["O1"].opportunity_outcome,
            out["O4"].opportunity_outcome) == ("Won", "Lost", "Open")
    assert out["O0"].avg_unit_price == 25000.0
    assert out["O2"].avg_unit_price is None and out["O3"].avg_unit_price is None
    assert out["O0"].days_to_close == 4


def test_running_won_amount_in_quarter(spark):
    # In creation order: won NULL, lost 50, won 100, won 20.
    spec = [(None, True), (50, False), (100, True), (20, True)]
    rows = [{"id": f"O{i}", "amount": money(a), "iswon": w, "fiscalyear": 2023,
             "fiscalquarter": 1, "createddate": ts(f"2023-01-0{i + 1} 00:00:00")}
            for i, (a, w) in enumerate(spec)]
    opp = staged(spark, "crm_opportunity", rows)
    out = _by(enrich.opportunity_enriched(opp, *_opp_context(spark), AS_OF_DEFAULT), "opportunity_id")
    got = [out[f"O{i}"].running_won_amount_in_quarter for i in range(4)]
    assert got == [None, money(0), money(100), money(120)]


def test_account_rankings_with_null_account_group(spark):
    rows = [
        {"id": "O1", "accountid": None, "amount": money(10), "createddate": ts("2023-01-01 00:00:00"),
         "stagename": "Prospecting"},
        {"id": "O2", "accountid": None, "amount": money(30), "createddate": ts("2023-01-02 00:00:00"),
         "stagename": "Qualification"},
        {"id": "O3", "accountid": None, "amount": None, "createddate": ts("2023-01-02 00:00:00"),
         "stagename": "Closed Won"},
    ]
    opp = staged(spark, "crm_opportunity", rows)
    out = _by(enrich.opportunity_enriched(opp, *_opp_context(spark), AS_OF_DEFAULT), "opportunity_id")
    assert [out[k].rank_by_amount_in_account for k in ("O1", "O2", "O3")] == [2, 1, 3]
    assert [out[k].rank_by_recency_in_account for k in ("O1", "O2", "O3")] == [3, 1, 2]
    assert [out[k].prev_opportunity_stage for k in ("O1", "O2", "O3")] == [
        None, "Prospecting", "Qualification"]
    assert {out[k].total_account_pipeline for k in out} == {money(40)}


def _case_context(spark):
    account = staged(spark, "crm_account", [{"id": "A1", "name": "Acme"}])
    contact = staged(spark, "crm_contact", [{"id": "N1", "firstname": None, "lastname": "Ng"}])
    user = staged(spark, "crm_user", [{"id": "U1", "firstname": "Ada", "lastname": "Ng"}])
    return account, contact, user


def test_case_resolution_and_sla(spark):
    created = ts("2023-03-01 10:59:00")
    closings = [ts("2023-03-01 14:59:00"), ts("2023-03-01 15:01:00"), ts("2023-03-01 08:00:00"), None]
    rows = [{"id": f"C{i}", "accountid": None, "contactid": "N1", "createddate": created,
             "closeddate": c, "isclosed": c is not None, "slaviolation__c": "false"}
            for i, c in enumerate(closings)]
    rows[1]["slaviolation__c"] = "No"
    rows[2]["slaviolation__c"] = None
    case = staged(spark, "crm_case", rows)
    history = staged(spark, "case_history", [{"id": "X1", "caseid": "C0",
                                              "lastmodifieddate": created}])
    out = _by(enrich.case_enriched(case, *_case_context(spark), history), "case_id")
    assert [out[f"C{i}"].hours_to_resolve for i in range(4)] == [4, 5, -2, None]
    assert [out[f"C{i}"].resolution_speed for i in range(4)] == ["Fast", "Normal", "Fast", "Open"]
    assert [out[f"C{i}"].resolved_within_sla for i in range(4)] == [True, False, False, None]
    assert out["C0"].total_status_changes == 1
    assert out["C1"].total_status_changes is None and out["C1"].first_status_change_date is None
    # Cases without an account form one group of four.
    assert {out[k].total_cases_for_account for k in out} == {4}
    assert out["C0"].contact_full_name is None


def test_lead_lifecycle_and_hot_flag(spark):
    rows = [
        {"id": "L1", "ownerid": "U1", "isconverted": True, "isdeleted": True, "rating": "Hot",
         "lastactivitydate": None, "createddate": ts("2023-01-01 00:00:00"),
         "converteddate": d("2023-01-05"), "email": " ", "phone": ""},
    ]
    lead = staged(spark, "crm_lead", rows)
    user = staged(spark, "crm_user", [{"id": "U1", "firstname": "Ada", "lastname": "Ng"}])
    out = enrich.lead_enriched(lead, user, lead_status_lookup(spark)).first()
    assert out.lead_lifecycle_stage == "Converted"
    assert out.is_hot_lead is False
    assert out.days_to_convert == 4
    assert out.has_email is True and out.has_phone is False


def test_account_tiers_and_sizes(spark):
    revenues = [1e9, 1e8, 1e7, 9999999, None]
    employees = [1000, 100, 1, 0, None]
    rows = [{"id": f"A{i}", "name": "x", "annualrevenue": money(r), "numberofemployees": e,
             "sla__c": ["Gold", "", None, " ", "Gold"][i]}
            for i, (r, e) in enumerate(zip(revenues, employees))]
    account = staged(spark, "crm_account", rows)
    user = staged(spark, "crm_user", [{"id": "U1"}])
    out = _by(dimensions.dim_account(account, user), "account_id")
    assert [out[f"A{i}"].account_tier for i in range(5)] == [
        "Enterprise", "Mid-Market", "SMB", "Other", "Other"]
    assert [out[f"A{i}"].company_size for i in range(5)] == [
        "Large", "Medium", "Small", "Unknown", "Unknown"]
    assert [out[f"A{i}"].has_sla for i in range(5)] == [True, False, False, True, True]


def test_contact_channel_and_names(spark):
    contact = staged(spark, "crm_contact", [
        {"id": "N1", "email": "a@example.com", "hasoptedoutofemail": False, "donotcall": True,
         "lastname": "Ng"},
        {"id": "N2", "email": "", "phone": "555", "donotcall": None, "mobilephone": "557",
         "lastname": "Ng"},
    ])
    account = staged(spark, "crm_account", [{"id": "A1", "name": "Acme"}])
    out = _by(dimensions.dim_contact(contact, account), "contact_id")
    assert out["N1"].is_contactable is False and out["N1"].preferred_contact_method == "Email"
    assert out["N2"].preferred_contact_method == "Mobile"
    assert out["N1"].full_name is None


def test_user_names_and_manager_flag(spark):
    user = staged(spark, "crm_user", [
        {"id": "U1", "firstname": None, "lastname": "Ng", "username": "u1", "managerid": "U1"},
        {"id": "U2", "firstname": None, "lastname": None, "username": "u2", "managerid": None},
    ])
    role = staged(spark, "user_role", [{"id": "R1", "name": "Rep"}])
    out = _by(dimensions.dim_user(user, role, AS_OF_DEFAULT), "user_id")
    assert out["U1"].full_name == "Ng" and out["U2"].full_name == "u2"
    assert out["U1"].is_manager is True and out["U2"].is_manager is False


def test_campaign_rates(spark):
    campaign = staged(spark, "campaign", [
        {"id": "G1", "amountwonopportunities": money(500), "actualcost": money(200),
         "budgetedcost": money(100)},
        {"id": "G2", "amountwonopportunities": money(500), "actualcost": money(200),
         "budgetedcost": money(0)},
    ])
    user = staged(spark, "crm_user", [{"id": "U1"}])
    out = _by(dimensions.dim_campaign(campaign, user), "campaign_id")
    assert (out["G1"].campaign_roi_pct, out["G1"].budget_utilization_pct,
            out["G1"].is_over_budget) == (300.0, 200.0, True)
    assert (out["G2"].campaign_roi_pct, out["G2"].budget_utilization_pct,
            out["G2"].is_over_budget) == (None, None, True)


def test_product_live_prices(spark):
    product = staged(spark, "product", [{"id": "P1", "name": "x"}, {"id": "P2", "name": "y"}])
    prices = staged(spark, "pricebook_entry", [
        {"id": "B1", "product2id": "P1", "unitprice": money(500), "isactive": True, "isdeleted": False},
        {"id": "B2", "product2id": "P1", "unitprice": money(1500), "isactive": True, "isdeleted": False},
        {"id": "B3", "product2id": "P1", "unitprice": money(9000), "isactive": False, "isdeleted": False},
        {"id": "B4", "product2id": "P1", "unitprice": money(9000), "isactive": True, "isdeleted": None},
    ])
    out = _by(dimensions.dim_product(product, prices), "product_id")
    p1 = out["P1"]
    assert (p1.pricebook_entry_count, p1.avg_unit_price, p1.price_range,
            p1.price_variance_pct) == (2, 1000.0, "Standard", 66.67)
    assert out["P2"].pricebook_entry_count is None and out["P2"].has_active_pricing is False


def test_orphan_deal_gets_null_account_key(spark):
    account, user, campaign, stages = _opp_context(spark)
    opp = staged(spark, "crm_opportunity", [{"id": "O1", "accountid": "A404", "ownerid": "U1"}])
    deals = enrich.opportunity_context(opp, account, user, campaign, stages, AS_OF_DEFAULT)
    fact = facts.fct_opportunity(deals, AS_OF_DEFAULT).first()
    assert fact.account_sk is None and fact.owner_sk is not None
    assert fact.loaded_at == dt.datetime(2024, 2, 1) and fact.model_name == "fct_opportunity"


def test_lead_funnel_example(spark):
    fct = spark.createDataFrame(
        [("Web", "Energy", True, False, 4), ("Web", "Energy", False, True, None),
         ("Web", "Energy", False, False, None)],
        "lead_source string, industry string, is_converted boolean, is_hot_lead boolean, "
        "days_to_convert long")
    row = reports.lead_funnel(fct).first()
    assert (row.total_leads, row.converted_leads, row.hot_leads, row.conversion_rate_pct,
            row.avg_days_to_convert) == (3, 1, 1, 33.33, 4.0)


def test_open_deals_summary_order(spark):
    fct = spark.createDataFrame(
        [("Late", "a", 10.0, False, False), ("Early", "b", 5.0, False, False),
         ("Other", "c", 50.0, False, False), ("Early", "d", 7.0, False, True),
         (None, "e", 1.0, False, False), ("Mid", "f", 1.0, True, False)],
        "pipeline_phase string, stage_label string, amount double, is_closed boolean, "
        "is_won boolean").withColumns({"account_name": F.lit("x"), "account_industry": F.lit("y"),
                                       "amount": F.col("amount").cast("decimal(18,2)")})
    rows = reports.open_deals_summary(fct).collect()
    assert [r.stage_label for r in rows][:3] == ["d", "b", "a"]
    assert {r.stage_label for r in rows[3:]} == {"c", "e"}
    assert rows[0].won_amount == money(7)
