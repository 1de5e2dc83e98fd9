-- Current CRM companies under business names.
SELECT
    id AS crm_company_id, name AS company_name, domain, createdate AS create_date,
    lastmodifieddate AS last_modified_date, company_url
FROM current_crm_companies
