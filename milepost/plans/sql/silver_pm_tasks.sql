-- Current tasks under business names.
SELECT
    id AS task_id, assigned_company_id AS pm_company_id, project_id, project_stage_id, assigned_user_id,
    created_by_user_id, closed_by_user_id, status_id AS task_status_id, type_id AS task_type_id,
    name AS task_title, description AS task_description, number AS task_number, visibility, ticket_key,
    timeframe, list_ids, foreign_list_ids, creation_date AS created_at, close_date AS completed_at
FROM current_tasks
