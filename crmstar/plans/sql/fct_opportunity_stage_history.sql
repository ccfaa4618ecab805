-- One row per recorded deal change with deal and account names and stage flags.
SELECT
  md5(h.id) AS history_sk, h.id AS opportunity_history_id, h.opportunityid AS opportunity_id,
  o.name AS opportunity_name, a.name AS account_name, h.stagename AS to_stage,
  h.fromopportunitystagename AS from_stage, h.amount, h.probability, h.closedate,
  h.forecastcategory, h.createddate AS created_at, h.isdeleted,
  h.fromopportunitystagename IS NULL AS is_first_stage,
  coalesce(h.stagename IN ('Closed Won', 'Closed Lost'), false) AS is_final_stage,
  TIMESTAMP '2024-02-01 00:00:00' AS loaded_at, 'fct_opportunity_stage_history' AS model_name,
  'dev' AS environment, DATE '2024-02-01' AS loaded_date
FROM opportunity_history h
LEFT JOIN crm_opportunity o ON h.opportunityid = o.id
LEFT JOIN crm_account a ON o.accountid = a.id
