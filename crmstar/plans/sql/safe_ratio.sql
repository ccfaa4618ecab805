-- Campaign cost ratio, NULL instead of a division error.
SELECT id AS campaign_id,
       CASE WHEN budgetedcost <> 0 THEN CAST(actualcost AS DOUBLE) / CAST(budgetedcost AS DOUBLE)
       END AS cost_ratio
FROM campaign
