-- Deal fact: enriched deals with dimension keys and audit columns.
SELECT
  md5(e.opportunity_id) AS opportunity_sk, e.opportunity_id, da.account_sk,
  du.user_sk AS owner_sk, dc.campaign_sk, e.accountid AS account_id,
  e.ownerid AS owner_id, e.campaignid AS campaign_id, e.contactid AS contact_id,
  e.opportunity_name, e.opportunity_type, e.stagename, e.stage_label, e.pipeline_phase,
  e.stage_sort_order, e.leadsource AS lead_source, e.forecastcategory AS forecast_category,
  e.forecastcategoryname AS forecast_category_name, e.account_name, e.account_industry,
  e.account_billing_country, e.owner_full_name, e.owner_department, e.campaign_name,
  e.campaign_type, e.amount, e.probability, e.expectedrevenue AS expected_revenue,
  e.totalopportunityquantity AS total_quantity, e.avg_unit_price, e.isclosed AS is_closed,
  e.iswon AS is_won, e.isprivate AS is_private, e.opportunity_outcome,
  e.deal_size_category, e.is_large_deal, e.closedate AS close_date,
  e.createddate AS created_at, e.lastmodifieddate AS last_modified_at,
  e.laststagechangedate AS last_stage_change_date, e.fiscalyear AS fiscal_year,
  e.fiscalquarter AS fiscal_quarter, e.days_to_close, e.days_since_last_activity,
  e.rank_by_amount_in_account, e.rank_by_recency_in_account, e.total_account_pipeline,
  e.prev_opportunity_stage, e.running_won_amount_in_quarter,
  TIMESTAMP '2024-02-01 00:00:00' AS loaded_at, 'fct_opportunity' AS model_name,
  'dev' AS environment, DATE '2024-02-01' AS loaded_date
FROM opportunity_enriched e
LEFT JOIN dim_account da ON e.accountid = da.account_id
LEFT JOIN dim_user du ON e.ownerid = du.user_id
LEFT JOIN dim_campaign dc ON e.campaignid = dc.campaign_id
