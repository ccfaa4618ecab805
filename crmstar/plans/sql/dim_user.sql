-- Users with display name, role name, manager flag and login recency.
SELECT
  md5(u.id) AS user_sk, u.id AS user_id, u.username, u.firstname AS first_name,
  u.lastname AS last_name,
  coalesce(u.firstname || ' ' || u.lastname, u.lastname, u.firstname, u.username) AS full_name,
  u.alias, u.title, u.department, u.division, u.companyname AS company_name,
  u.employeenumber AS employee_number, u.email, u.phone, u.mobilephone AS mobile_phone,
  u.usertype AS user_type, u.isactive AS is_active, u.forecastenabled AS is_forecast_enabled,
  u.timezonesidkey AS timezone, u.localesidkey AS locale, u.languagelocalekey AS language,
  u.userroleid AS user_role_id, r.name AS role_name, u.managerid AS manager_id,
  u.profileid AS profile_id, u.lastlogindate AS last_login_at, u.createddate AS created_at,
  u.lastmodifieddate AS last_modified_at,
  m.managerid IS NOT NULL AS is_manager,
  CAST(DATE '2024-02-01' - CAST(u.lastlogindate AS DATE) AS BIGINT) AS days_since_last_login,
  coalesce(u.isactive AND u.usertype = 'Standard', false) AS is_standard_active_user
FROM crm_user u
LEFT JOIN user_role r ON u.userroleid = r.id
LEFT JOIN managers m ON u.id = m.managerid
