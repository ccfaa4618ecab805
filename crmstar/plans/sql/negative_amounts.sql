-- Deals with a negative amount.
SELECT id AS opportunity_id, amount FROM crm_opportunity WHERE amount < 0
