-- Leads per creation month and source, with the deals and revenue they led to.
WITH named AS (
    SELECT l.*, row_number() OVER (PARTITION BY convertedopportunityid ORDER BY createddate, id) AS turn
    FROM crm_lead l
), joined AS (
    SELECT n.createddate, n.leadsource, n.isconverted, o.id AS deal, o.iswon, o.amount
    FROM named n LEFT JOIN crm_opportunity o ON o.id = n.convertedopportunityid AND n.turn = 1
)
SELECT CAST(date_trunc('month', createddate) AS DATE) AS created_month, leadsource AS lead_source,
       count(*) AS leads, count(*) FILTER (isconverted) AS converted_leads, count(deal) AS deals,
       count(deal) FILTER (iswon) AS won_deals, coalesce(sum(amount) FILTER (iswon), 0) AS won_amount
FROM joined GROUP BY ALL
