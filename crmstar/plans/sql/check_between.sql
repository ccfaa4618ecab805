-- Fact values outside their inclusive ranges.
SELECT 'fct_opportunity' AS model, opportunity_id AS row_id, 'probability' AS column_name,
       CAST(probability AS DOUBLE) AS failing_value
FROM fct_opportunity WHERE probability < 0 OR probability > 100
UNION ALL
SELECT 'fct_case', case_id, 'hours_to_resolve', CAST(hours_to_resolve AS DOUBLE)
FROM fct_case WHERE hours_to_resolve < 0 OR hours_to_resolve > 8760
