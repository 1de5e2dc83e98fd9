-- The run, id and archiving of every row of the nine raw tables.
SELECT 'crm_deals' AS table_name, run, id, false AS is_archived FROM crm_deals
UNION ALL SELECT 'crm_companies', run, id, false FROM crm_companies
UNION ALL SELECT 'pm_companies', run, id, is_archived IS TRUE FROM pm_companies
UNION ALL SELECT 'pm_users', run, id, false FROM pm_users
UNION ALL SELECT 'pm_company_users', run, id, false FROM pm_company_users
UNION ALL SELECT 'pm_lists', run, id, false FROM pm_lists
UNION ALL SELECT 'pm_tasks', run, id, is_archived IS TRUE FROM pm_tasks
UNION ALL SELECT 'pm_' || entity, run, id, false FROM pm_lookups WHERE entity IN ('task_statuses', 'task_types')
