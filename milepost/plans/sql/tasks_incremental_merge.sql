-- Each task's most recently modified row from the first run that offered it, unless that row is archived.
SELECT
    id AS task_id, run AS source_run, updated_at, assigned_company_id AS pm_company_id, name AS task_title,
    status_id AS task_status_id, assigned_user_id, close_date AS completed_at
FROM ranked_task_rows
WHERE age_rank = 1
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, run) = 1 AND is_archived IS NOT TRUE
