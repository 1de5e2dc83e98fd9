-- PM companies whose CRM id is missing, unknown or shared.
SELECT
    pm_company_id,
    crm_id,
    CASE
        WHEN coalesce(crm_id, '') = '' THEN 'no_link'
        WHEN NOT is_known THEN 'unmatched'
        WHEN sharing_companies > 1 THEN 'shared'
    END AS issue,
    sharing_companies,
    deals
FROM (
    SELECT
        id AS pm_company_id,
        crm_id,
        crm_id IN (SELECT id FROM current_crm_companies) AS is_known,
        (SELECT count(*) FROM current_pm_companies WHERE crm_id = nullif(pm.crm_id, '')) AS sharing_companies,
        (SELECT count(*) FROM current_deals WHERE company_id = nullif(pm.crm_id, '')) AS deals
    FROM current_pm_companies AS pm
)
WHERE issue IS NOT NULL
