-- The customers that have a CRM id.
SELECT * FROM matched_companies WHERE customer_key IS NOT NULL
