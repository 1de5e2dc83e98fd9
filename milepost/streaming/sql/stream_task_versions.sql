-- Each version of a task once.
SELECT DISTINCT
    id AS task_id, updated_at, is_archived IS TRUE AS is_archived, status_id, assigned_user_id, close_date
FROM ranked_task_rows
