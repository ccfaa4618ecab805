-- Staged deal amounts and probabilities that are zero or negative.
SELECT id AS opportunity_id, 'amount' AS column_name, CAST(amount AS DOUBLE) AS failing_value
FROM crm_opportunity WHERE amount <= 0
UNION ALL
SELECT id, 'probability', CAST(probability AS DOUBLE) FROM crm_opportunity WHERE probability <= 0
