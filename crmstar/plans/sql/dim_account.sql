-- Accounts with owner name, revenue tier, company size and SLA flag.
SELECT
  md5(a.id) AS account_sk, a.id AS account_id, a.name AS account_name,
  a.type AS account_type, a.industry, a.rating, a.website, a.accountnumber AS account_number,
  a.ownership, a.tickersymbol AS ticker_symbol, a.description,
  a.annualrevenue AS annual_revenue, a.numberofemployees AS number_of_employees,
  a.billingstreet AS billing_street, a.billingcity AS billing_city,
  a.billingstate AS billing_state, a.billingpostalcode AS billing_postal_code,
  a.billingcountry AS billing_country, a.sla__c AS sla_tier,
  a.slaexpirationdate__c AS sla_expiration_date, a.slaserialnumber__c AS sla_serial_number,
  a.customerpriority__c AS customer_priority, a.active__c AS is_active,
  a.ownerid AS owner_id, u.firstname || ' ' || u.lastname AS owner_full_name,
  a.parentid AS parent_account_id, a.createddate AS created_at,
  a.lastmodifieddate AS last_modified_at,
  CASE WHEN a.annualrevenue >= 1000000000 THEN 'Enterprise'
       WHEN a.annualrevenue >= 100000000 THEN 'Mid-Market'
       WHEN a.annualrevenue >= 10000000 THEN 'SMB' ELSE 'Other' END AS account_tier,
  coalesce(a.annualrevenue >= 1000000000, false) AS is_enterprise,
  coalesce(a.sla__c IS NOT NULL AND a.sla__c <> '', false) AS has_sla,
  CASE WHEN a.numberofemployees >= 1000 THEN 'Large'
       WHEN a.numberofemployees >= 100 THEN 'Medium'
       WHEN a.numberofemployees > 0 THEN 'Small' ELSE 'Unknown' END AS company_size
FROM crm_account a
LEFT JOIN crm_user u ON a.ownerid = u.id
