-- Every lead with owner and status context, lifecycle, flags and windows.
WITH base AS (
  SELECT
    l.id AS lead_id, l.ownerid, l.convertedaccountid, l.convertedcontactid,
    l.convertedopportunityid, l.salutation, l.firstname, l.lastname,
    l.firstname || ' ' || l.lastname AS lead_full_name, l.title, l.company, l.industry,
    l.leadsource, l.status AS lead_status, l.rating, l.annualrevenue, l.numberofemployees,
    l.productinterest__c AS product_interest, l.currentgenerators__c AS current_generators,
    l.numberoflocations__c AS number_of_locations, l.email, l.phone, l.city, l.state,
    l.country, l.isconverted, l.isdeleted, l.hasoptedoutofemail, l.donotcall,
    l.createddate, l.converteddate, l.lastmodifieddate, l.lastactivitydate,
    u.firstname || ' ' || u.lastname AS owner_full_name, u.department AS owner_department,
    s.status_label, s.is_active AS status_is_active, s.is_converted AS status_is_converted,
    CAST(s.sort_order AS INTEGER) AS status_sort_order,
    CAST(l.converteddate - CAST(l.createddate AS DATE) AS BIGINT) AS days_to_convert,
    CASE WHEN l.isconverted THEN 'Converted' WHEN l.isdeleted THEN 'Deleted'
         ELSE 'Active' END AS lead_lifecycle_stage,
    coalesce(l.rating = 'Hot' AND l.lastactivitydate IS NOT NULL, false) AS is_hot_lead,
    coalesce(l.email IS NOT NULL AND l.email <> '', false) AS has_email,
    coalesce(l.phone IS NOT NULL AND l.phone <> '', false) AS has_phone
  FROM crm_lead l
  LEFT JOIN crm_user u ON l.ownerid = u.id
  LEFT JOIN lead_status_lookup_map s ON l.status = s.lead_status
)
SELECT
  *,
  row_number() OVER (PARTITION BY ownerid
                     ORDER BY createddate DESC NULLS LAST, lead_id) AS recency_rank_for_owner,
  count(*) OVER (PARTITION BY ownerid) AS total_leads_for_owner,
  CAST(sum(CASE WHEN isconverted THEN 1 ELSE 0 END) OVER (PARTITION BY ownerid) AS BIGINT)
    AS converted_leads_for_owner,
  count(*) OVER (PARTITION BY company) AS total_leads_from_company,
  lag(lead_status) OVER (PARTITION BY ownerid
                         ORDER BY createddate ASC NULLS LAST, lead_id) AS prev_lead_status_for_owner,
  row_number() OVER (PARTITION BY industry, leadsource
                     ORDER BY createddate DESC NULLS LAST, lead_id) AS recency_rank_in_industry_source
FROM base
