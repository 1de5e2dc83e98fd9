-- Every current task with its customer, status, type, staff, progress and milestone type.
SELECT
    task_id, pm_company_id, crm_company_id, customer_name, customer_stage, task.task_title, task_description,
    task_number, project_id, project_stage_id,
    status.name AS task_status, status.state AS status_state, kind.name AS task_type,
    assigned_user_id, assignee.full_name AS assigned_to, assignee.email AS assigned_to_email,
    created_by_user_id, creator.full_name AS created_by,
    closed_by_user_id, closer.full_name AS closed_by,
    timeframe, created_at, completed_at,
    CASE if(completed_at IS NULL, status.state, 'done')
        WHEN 'done' THEN 'Completed' WHEN 'in_progress' THEN 'In Progress' ELSE 'Not Started'
    END AS milestone_status,
    milestone_type, visibility, ticket_key, list_ids, foreign_list_ids
FROM silver_pm_tasks AS task
JOIN task_milestone_types USING (task_id)
LEFT JOIN gold_dim_customers USING (pm_company_id)
LEFT JOIN current_lookups AS status ON status.entity = 'task_statuses' AND status.id = task_status_id
LEFT JOIN current_lookups AS kind ON kind.entity = 'task_types' AND kind.id = task_type_id
LEFT JOIN silver_pm_users AS assignee ON assignee.user_id = assigned_user_id
LEFT JOIN silver_pm_users AS creator ON creator.user_id = created_by_user_id
LEFT JOIN silver_pm_users AS closer ON closer.user_id = closed_by_user_id
