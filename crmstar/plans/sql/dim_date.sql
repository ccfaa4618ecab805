-- Calendar from 2018-01-01 to 2030-12-31: Sunday-based and ISO weeks, months, quarters, years,
-- and the deals, leads and cases created each day.
WITH s AS (
  SELECT CAST(generate_series AS DATE) AS date_day
  FROM generate_series(DATE '2018-01-01', DATE '2030-12-31', INTERVAL 1 DAY)
), d AS (
  SELECT date_day, CAST(date_day - INTERVAL 1 YEAR AS DATE) AS py FROM s
), o AS (
  SELECT CAST(createddate AS DATE) AS day, count(*) AS n FROM crm_opportunity
  WHERE createddate IS NOT NULL GROUP BY 1
), l AS (
  SELECT CAST(createddate AS DATE) AS day, count(*) AS n FROM crm_lead
  WHERE createddate IS NOT NULL GROUP BY 1
), k AS (
  SELECT CAST(createddate AS DATE) AS day, count(*) AS n FROM crm_case
  WHERE createddate IS NOT NULL GROUP BY 1
)
SELECT
  date_day,
  date_day - 1 AS prior_date_day,
  date_day + 1 AS next_date_day,
  py AS prior_year_date_day,
  date_day - 364 AS prior_year_over_year_date_day,
  CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week,
  CAST(isodow(date_day) AS INTEGER) AS day_of_week_iso,
  strftime(date_day, '%A') AS day_of_week_name,
  strftime(date_day, '%a') AS day_of_week_name_short,
  CAST(dayofmonth(date_day) AS INTEGER) AS day_of_month,
  CAST(dayofyear(date_day) AS INTEGER) AS day_of_year,
  date_day - CAST(dayofweek(date_day) AS INTEGER) AS week_start_date,
  date_day - CAST(dayofweek(date_day) AS INTEGER) + 6 AS week_end_date,
  py - CAST(dayofweek(py) AS INTEGER) AS prior_year_week_start_date,
  py - CAST(dayofweek(py) AS INTEGER) + 6 AS prior_year_week_end_date,
  CAST(floor((dayofyear(date_day) + dayofweek(CAST(date_trunc('year', date_day) AS DATE)) - 1) / 7)
       + 1 AS INTEGER) AS week_of_year,
  date_day - CAST(isodow(date_day) - 1 AS INTEGER) AS iso_week_start_date,
  date_day - CAST(isodow(date_day) - 1 AS INTEGER) + 6 AS iso_week_end_date,
  py - CAST(isodow(py) - 1 AS INTEGER) AS prior_year_iso_week_start_date,
  py - CAST(isodow(py) - 1 AS INTEGER) + 6 AS prior_year_iso_week_end_date,
  CAST(week(date_day) AS INTEGER) AS iso_week_of_year,
  CAST(week(py) AS INTEGER) AS prior_year_iso_week_of_year,
  CAST(month(date_day) AS INTEGER) AS month_of_year,
  strftime(date_day, '%B') AS month_name,
  strftime(date_day, '%b') AS month_name_short,
  CAST(date_trunc('month', date_day) AS DATE) AS month_start_date,
  last_day(date_day) AS month_end_date,
  CAST(date_trunc('month', py) AS DATE) AS prior_year_month_start_date,
  last_day(py) AS prior_year_month_end_date,
  CAST(quarter(date_day) AS INTEGER) AS quarter_of_year,
  CAST(date_trunc('quarter', date_day) AS DATE) AS quarter_start_date,
  CAST(date_trunc('quarter', date_day) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end_date,
  CAST(year(date_day) AS INTEGER) AS year_number,
  CAST(date_trunc('year', date_day) AS DATE) AS year_start_date,
  CAST(date_trunc('year', date_day) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS year_end_date,
  CAST(month(date_day) AS INTEGER) AS fiscal_month_of_year,
  CAST(quarter(date_day) AS INTEGER) AS fiscal_quarter_of_year,
  CAST(year(date_day) AS INTEGER) AS fiscal_year_number,
  coalesce(o.n, 0) AS deals_created,
  coalesce(l.n, 0) AS leads_created,
  coalesce(k.n, 0) AS cases_created
FROM d
LEFT JOIN o ON d.date_day = o.day
LEFT JOIN l ON d.date_day = l.day
LEFT JOIN k ON d.date_day = k.day
