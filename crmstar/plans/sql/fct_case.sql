-- Case fact: enriched cases with dimension keys and audit columns.
SELECT
  md5(e.case_id) AS case_sk, e.case_id, e.casenumber AS case_number, da.account_sk,
  dc.contact_sk, du.user_sk AS owner_sk, e.accountid AS account_id,
  e.contactid AS contact_id, e.ownerid AS owner_id, e.productid AS product_id,
  e.case_type, e.case_status, e.case_reason, e.case_origin, e.subject, e.priority,
  e.account_name, e.account_industry, e.contact_full_name, e.contact_email,
  e.owner_full_name, e.owner_department, e.isclosed AS is_closed,
  e.isescalated AS is_escalated, e.is_sla_violation, e.resolved_within_sla,
  e.is_high_priority, e.resolution_speed, e.createddate AS created_at,
  e.closeddate AS closed_at, e.lastmodifieddate AS last_modified_at,
  e.slastartdate AS sla_start_date, e.slaexitdate AS sla_exit_date, e.hours_to_resolve,
  e.days_to_resolve, e.total_status_changes, e.first_status_change_date,
  e.last_status_change_date, e.case_recency_rank_in_account, e.total_cases_for_account,
  e.cases_by_type_for_account, e.closed_cases_for_account, e.prev_case_status,
  TIMESTAMP '2024-02-01 00:00:00' AS loaded_at, 'fct_case' AS model_name,
  'dev' AS environment, DATE '2024-02-01' AS loaded_date
FROM case_enriched e
LEFT JOIN dim_account da ON e.accountid = da.account_id
LEFT JOIN dim_contact dc ON e.contactid = dc.contact_id
LEFT JOIN dim_user du ON e.ownerid = du.user_id
