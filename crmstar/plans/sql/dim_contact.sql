-- Contacts with account name, contactability and preferred channel.
SELECT
  md5(c.id) AS contact_sk, c.id AS contact_id, c.salutation, c.firstname AS first_name,
  c.lastname AS last_name, c.firstname || ' ' || c.lastname AS full_name, c.title,
  c.department, c.email, c.phone, c.mobilephone AS mobile_phone,
  c.mailingstreet AS mailing_street, c.mailingcity AS mailing_city,
  c.mailingstate AS mailing_state, c.mailingpostalcode AS mailing_postal_code,
  c.mailingcountry AS mailing_country, c.leadsource AS lead_source, c.birthdate,
  c.hasoptedoutofemail AS has_opted_out_of_email, c.hasoptedoutoffax AS has_opted_out_of_fax,
  c.donotcall AS do_not_call, c.level__c AS contact_level, c.languages__c AS languages,
  c.accountid AS account_id, a.name AS account_name, c.ownerid AS owner_id,
  c.reportstoid AS reports_to_id, c.createddate AS created_at,
  c.lastmodifieddate AS last_modified_at,
  coalesce(c.email IS NOT NULL AND c.email <> '' AND c.hasoptedoutofemail = false
           AND c.donotcall = false, false) AS is_contactable,
  CASE WHEN c.email IS NOT NULL AND c.email <> '' AND c.hasoptedoutofemail = false THEN 'Email'
       WHEN c.phone IS NOT NULL AND c.phone <> '' AND c.donotcall = false THEN 'Phone'
       WHEN c.mobilephone IS NOT NULL AND c.mobilephone <> '' THEN 'Mobile'
       ELSE 'None' END AS preferred_contact_method,
  coalesce(c.email IS NOT NULL AND c.email <> '', false) AS has_email,
  coalesce(c.phone IS NOT NULL AND c.phone <> '', false) AS has_phone
FROM crm_contact c
LEFT JOIN crm_account a ON c.accountid = a.id
