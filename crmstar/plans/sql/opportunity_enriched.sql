-- Every deal with account, owner, campaign and stage context and window metrics.
WITH base AS (
  SELECT
    o.id AS opportunity_id, o.accountid, o.ownerid, o.campaignid, o.contactid,
    o.name AS opportunity_name, o.type AS opportunity_type, o.stagename, o.leadsource,
    o.forecastcategory, o.forecastcategoryname, s.stage_label, s.pipeline_phase,
    CAST(s.sort_order AS INTEGER) AS stage_sort_order, o.amount, o.probability,
    o.expectedrevenue, o.totalopportunityquantity, o.isclosed, o.iswon, o.isprivate,
    o.hasopportunitylineitem, o.closedate, o.createddate, o.lastmodifieddate,
    o.laststagechangedate, o.lastactivitydate, o.fiscalyear, o.fiscalquarter,
    a.name AS account_name, a.industry AS account_industry, a.type AS account_type,
    a.rating AS account_rating, a.annualrevenue AS account_annual_revenue,
    a.numberofemployees AS account_employee_count,
    a.billingcountry AS account_billing_country, a.billingstate AS account_billing_state,
    u.firstname || ' ' || u.lastname AS owner_full_name, u.title AS owner_title,
    u.department AS owner_department,
    c.name AS campaign_name, c.type AS campaign_type, c.status AS campaign_status,
    CAST(o.closedate - CAST(o.createddate AS DATE) AS BIGINT) AS days_to_close,
    CAST(DATE '2024-02-01' - o.lastactivitydate AS BIGINT) AS days_since_last_activity,
    CASE WHEN o.iswon THEN 'Won' WHEN o.isclosed THEN 'Lost' ELSE 'Open' END
      AS opportunity_outcome,
    CASE WHEN o.totalopportunityquantity <> 0
         THEN CAST(o.amount AS DOUBLE) / o.totalopportunityquantity END AS avg_unit_price,
    CASE WHEN o.amount >= 100000 THEN 'Large' WHEN o.amount >= 10000 THEN 'Medium'
         WHEN o.amount > 0 THEN 'Small' ELSE 'Unknown' END AS deal_size_category,
    coalesce(o.amount >= 100000, false) AS is_large_deal
  FROM crm_opportunity o
  LEFT JOIN crm_account a ON o.accountid = a.id
  LEFT JOIN crm_user u ON o.ownerid = u.id
  LEFT JOIN campaign c ON o.campaignid = c.id
  LEFT JOIN opportunity_stage_lookup_map s ON o.stagename = s.stage_name
)
SELECT
  *,
  row_number() OVER (PARTITION BY accountid
                     ORDER BY amount DESC NULLS LAST, opportunity_id) AS rank_by_amount_in_account,
  row_number() OVER (PARTITION BY accountid
                     ORDER BY createddate DESC NULLS LAST, opportunity_id) AS rank_by_recency_in_account,
  CAST(sum(amount) OVER (PARTITION BY accountid) AS DECIMAL(28,2)) AS total_account_pipeline,
  lag(stagename) OVER (PARTITION BY accountid
                       ORDER BY createddate ASC NULLS LAST, opportunity_id) AS prev_opportunity_stage,
  CAST(sum(CASE WHEN iswon THEN amount ELSE 0 END) OVER (
         PARTITION BY fiscalyear, fiscalquarter
         ORDER BY createddate ASC NULLS LAST, opportunity_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
    AS running_won_amount_in_quarter
FROM base
