-- Current PM and CRM companies matched by CRM id, with unmatched ones of both kept.
SELECT
    coalesce(pm.crm_id, crm.id) AS customer_key,
    crm.id AS crm_company_id,
    pm.id AS pm_company_id,
    coalesce(pm.name, crm.name) AS customer_name,
    crm.domain,
    crm.current_software,
    crm.createdate AS crm_created_at,
    pm.created_at AS pm_created_at,
    if(pm.id IS NULL, 'Sales Only', 'Implementation') AS customer_stage
FROM current_pm_companies AS pm
FULL JOIN current_crm_companies AS crm ON crm.id = pm.crm_id
