-- Open pipeline by phase, stage label, account name and industry.
SELECT pipeline_phase, stage_label, account_name, account_industry,
       count(*) AS opportunity_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
       CAST(sum(CASE WHEN is_won THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS won_amount
FROM fct_opportunity
WHERE is_closed = false
GROUP BY pipeline_phase, stage_label, account_name, account_industry
ORDER BY CASE pipeline_phase WHEN 'Early' THEN 1 WHEN 'Mid' THEN 2 WHEN 'Late' THEN 3 ELSE 4 END,
         total_amount DESC NULLS LAST
