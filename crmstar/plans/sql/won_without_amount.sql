-- Won deals whose amount is missing, zero or negative.
SELECT id AS opportunity_id, stagename, amount FROM crm_opportunity
WHERE iswon AND (amount IS NULL OR amount <= 0)
