-- The customer dimension.
SELECT * EXCLUDE (current_software, pm_created_at) FROM matched_companies
