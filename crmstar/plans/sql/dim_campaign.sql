-- Campaigns with owner name, ROI, budget use and the campaign's own rates.
-- Percentages are rounded half away from zero in exact integer arithmetic.
WITH c AS (
  SELECT *,
    CAST((amountwonopportunities - actualcost) * 100 AS HUGEINT) AS roi_n,
    CAST(actualcost * 100 AS HUGEINT) AS act_n,
    CAST(budgetedcost * 100 AS HUGEINT) AS bud_d
  FROM campaign
)
SELECT
  md5(c.id) AS campaign_sk, c.id AS campaign_id, c.name AS campaign_name,
  c.type AS campaign_type, c.status AS campaign_status, c.isactive AS is_active,
  c.description, c.startdate AS start_date, c.enddate AS end_date,
  c.budgetedcost AS budgeted_cost, c.actualcost AS actual_cost,
  c.expectedrevenue AS expected_revenue, c.numbersent AS number_sent,
  c.numberofleads AS number_of_leads, c.numberofconvertedleads AS number_of_converted_leads,
  c.numberofcontacts AS number_of_contacts, c.numberofresponses AS number_of_responses,
  c.numberofopportunities AS number_of_opportunities,
  c.numberofwonopportunities AS number_of_won_opportunities,
  c.amountallopportunities AS amount_all_opportunities,
  c.amountwonopportunities AS amount_won_opportunities, c.ownerid AS owner_id,
  u.firstname || ' ' || u.lastname AS owner_full_name, c.parentid AS parent_campaign_id,
  c.createddate AS created_at, c.lastmodifieddate AS last_modified_at,
  CASE WHEN c.bud_d <> 0 THEN CAST(sign(c.roi_n) * sign(c.bud_d)
       * ((abs(c.roi_n) * 20000 + abs(c.bud_d)) // (2 * abs(c.bud_d))) AS DOUBLE) / 100.0
  END AS campaign_roi_pct,
  CASE WHEN c.bud_d <> 0 THEN CAST(sign(c.act_n) * sign(c.bud_d)
       * ((abs(c.act_n) * 20000 + abs(c.bud_d)) // (2 * abs(c.bud_d))) AS DOUBLE) / 100.0
  END AS budget_utilization_pct,
  coalesce(c.actualcost > c.budgetedcost, false) AS is_over_budget,
  CASE WHEN c.numberofleads <> 0 THEN CAST(sign(c.numberofconvertedleads) * sign(c.numberofleads)
       * ((abs(c.numberofconvertedleads) * 20000 + abs(c.numberofleads))
          // (2 * abs(c.numberofleads))) AS DOUBLE) / 100.0
  END AS lead_conversion_rate_pct,
  CASE WHEN c.numberofopportunities <> 0 THEN CAST(sign(c.numberofwonopportunities)
       * sign(c.numberofopportunities)
       * ((abs(c.numberofwonopportunities) * 20000 + abs(c.numberofopportunities))
          // (2 * abs(c.numberofopportunities))) AS DOUBLE) / 100.0
  END AS opportunity_win_rate_pct
FROM c
LEFT JOIN crm_user u ON c.ownerid = u.id
