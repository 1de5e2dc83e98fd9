-- Null and dangling ids in each of the ten relations.
WITH relations (relation, target) AS (
    VALUES
        ('crm_deals.company_id', 'crm_companies'),
        ('pm_companies.crm_id', 'crm_companies'),
        ('pm_company_users.company_id', 'pm_companies'),
        ('pm_tasks.assigned_company_id', 'pm_companies'),
        ('pm_tasks.assigned_user_id', 'pm_users'),
        ('pm_tasks.created_by_user_id', 'pm_users'),
        ('pm_tasks.closed_by_user_id', 'pm_users'),
        ('pm_tasks.status_id', 'task_statuses'),
        ('pm_tasks.type_id', 'task_types'),
        ('pm_tasks.list_ids', 'pm_lists')
),
held (relation, id) AS (
    SELECT 'crm_deals.company_id', company_id FROM current_deals
    UNION ALL SELECT 'pm_companies.crm_id', crm_id FROM current_pm_companies
    UNION ALL SELECT 'pm_company_users.company_id', pm_company_id FROM silver_pm_company_users
    UNION ALL SELECT 'pm_tasks.assigned_company_id', assigned_company_id FROM current_tasks
    UNION ALL SELECT 'pm_tasks.assigned_user_id', assigned_user_id FROM current_tasks
    UNION ALL SELECT 'pm_tasks.created_by_user_id', created_by_user_id FROM current_tasks
    UNION ALL SELECT 'pm_tasks.closed_by_user_id', closed_by_user_id FROM current_tasks
    UNION ALL SELECT 'pm_tasks.status_id', status_id FROM current_tasks
    UNION ALL SELECT 'pm_tasks.type_id', type_id FROM current_tasks
    UNION ALL SELECT 'pm_tasks.list_ids', unnest(list_ids) FROM current_tasks
),
known (target, id) AS (
    SELECT 'crm_companies', id FROM current_crm_companies
    UNION ALL SELECT 'pm_companies', id FROM current_pm_companies
    UNION ALL SELECT 'pm_users', user_id FROM silver_pm_users
    UNION ALL SELECT 'pm_lists', id FROM current_lists
    UNION ALL SELECT entity, id FROM current_lookups
)
SELECT
    relations.relation,
    count(held.relation) AS refs,
    count(held.relation) - count(held.id) AS null_refs,
    count(held.id) FILTER (known.id IS NULL) AS orphan_refs,
    count(DISTINCT held.id) FILTER (known.id IS NULL) AS orphan_values
FROM relations
LEFT JOIN held ON held.relation = relations.relation
LEFT JOIN known ON known.target = relations.target AND known.id = held.id
GROUP BY relations.relation
