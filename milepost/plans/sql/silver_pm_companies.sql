-- Current PM companies under business names.
SELECT id AS pm_company_id, crm_id AS crm_company_id, name AS company_name, description AS company_description
FROM current_pm_companies
