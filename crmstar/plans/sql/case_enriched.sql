-- Every case with history summary, parents, resolution time, SLA outcome and load.
WITH base AS (
  SELECT
    k.id AS case_id, k.accountid, k.contactid, k.ownerid, k.productid, k.casenumber,
    k.type AS case_type, k.status AS case_status, k.reason AS case_reason,
    k.origin AS case_origin, k.subject, k.priority, k.isclosed, k.isescalated,
    k.createddate, k.closeddate, k.lastmodifieddate, k.slastartdate, k.slaexitdate,
    k.slaviolation__c AS is_sla_violation,
    a.name AS account_name, a.industry AS account_industry, a.type AS account_type,
    c.firstname || ' ' || c.lastname AS contact_full_name, c.email AS contact_email,
    c.phone AS contact_phone,
    u.firstname || ' ' || u.lastname AS owner_full_name, u.department AS owner_department,
    h.total_status_changes, h.first_status_change_date, h.last_status_change_date,
    CAST((CAST(k.closeddate AS DATE) - CAST(k.createddate AS DATE)) * 24
         + hour(k.closeddate) - hour(k.createddate) AS BIGINT) AS hours_to_resolve,
    CAST(CAST(k.closeddate AS DATE) - CAST(k.createddate AS DATE) AS BIGINT) AS days_to_resolve,
    CASE WHEN k.isclosed AND k.slaviolation__c = 'false' THEN true
         WHEN k.isclosed THEN false END AS resolved_within_sla,
    coalesce(k.priority IN ('High', 'Critical'), false) AS is_high_priority
  FROM crm_case k
  LEFT JOIN crm_account a ON k.accountid = a.id
  LEFT JOIN crm_contact c ON k.contactid = c.id
  LEFT JOIN crm_user u ON k.ownerid = u.id
  LEFT JOIN case_status_summary h ON k.id = h.caseid
)
SELECT
  case_id, accountid, contactid, ownerid, productid, casenumber, case_type, case_status,
  case_reason, case_origin, subject, priority, isclosed, isescalated, createddate,
  closeddate, lastmodifieddate, slastartdate, slaexitdate, is_sla_violation, account_name,
  account_industry, account_type, contact_full_name, contact_email, contact_phone,
  owner_full_name, owner_department, total_status_changes, first_status_change_date,
  last_status_change_date, hours_to_resolve, days_to_resolve, resolved_within_sla,
  is_high_priority,
  CASE WHEN hours_to_resolve <= 4 THEN 'Fast' WHEN hours_to_resolve <= 24 THEN 'Normal'
       WHEN hours_to_resolve > 24 THEN 'Slow' ELSE 'Open' END AS resolution_speed,
  row_number() OVER (PARTITION BY accountid
                     ORDER BY createddate DESC NULLS LAST, case_id) AS case_recency_rank_in_account,
  count(*) OVER (PARTITION BY accountid) AS total_cases_for_account,
  count(*) OVER (PARTITION BY accountid, case_type) AS cases_by_type_for_account,
  CAST(sum(CASE WHEN isclosed THEN 1 ELSE 0 END) OVER (PARTITION BY accountid) AS BIGINT)
    AS closed_cases_for_account,
  lag(case_status) OVER (PARTITION BY accountid
                         ORDER BY createddate ASC NULLS LAST, case_id) AS prev_case_status
FROM base
