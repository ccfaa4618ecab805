-- Lead fact with owner key, owner conversion rate and audit columns.
SELECT
  md5(e.lead_id) AS lead_sk, e.lead_id, du.user_sk AS owner_sk, e.ownerid AS owner_id,
  e.convertedaccountid AS converted_account_id, e.convertedcontactid AS converted_contact_id,
  e.convertedopportunityid AS converted_opportunity_id, e.lead_full_name, e.title,
  e.company, e.industry, e.leadsource AS lead_source, e.lead_status, e.status_label,
  e.status_sort_order, e.rating, e.product_interest, e.annualrevenue AS annual_revenue,
  e.numberofemployees AS number_of_employees, e.city, e.state, e.country, e.email, e.phone,
  e.owner_full_name, e.owner_department, e.isconverted AS is_converted,
  e.hasoptedoutofemail AS has_opted_out_of_email, e.donotcall AS do_not_call,
  e.is_hot_lead, e.has_email, e.has_phone, e.lead_lifecycle_stage,
  e.createddate AS created_at, e.converteddate AS converted_at,
  e.lastmodifieddate AS last_modified_at, e.lastactivitydate AS last_activity_at,
  e.days_to_convert, e.recency_rank_for_owner, e.total_leads_for_owner,
  e.converted_leads_for_owner, e.total_leads_from_company, e.prev_lead_status_for_owner,
  e.recency_rank_in_industry_source,
  CASE WHEN e.total_leads_for_owner <> 0 THEN CAST(
       (e.converted_leads_for_owner * 20000 + e.total_leads_for_owner)
       // (2 * e.total_leads_for_owner) AS DOUBLE) / 100.0 END AS owner_conversion_rate_pct,
  TIMESTAMP '2024-02-01 00:00:00' AS loaded_at, 'fct_lead' AS model_name,
  'dev' AS environment, DATE '2024-02-01' AS loaded_date
FROM lead_enriched e
LEFT JOIN dim_user du ON e.ownerid = du.user_id
