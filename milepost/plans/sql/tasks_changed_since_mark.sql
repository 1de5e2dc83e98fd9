-- The newest row of each task in the greatest run, if it was modified after the mark.
SELECT
    id AS task_id, updated_at, is_archived IS TRUE AS is_archived, assigned_company_id AS pm_company_id,
    name AS task_title, status_id AS task_status_id, close_date AS completed_at
FROM ranked_task_rows
WHERE run = (SELECT max(run) FROM pm_tasks) AND age_rank = 1 AND updated_at > coalesce(
    (SELECT timezone('UTC', updated_after) FROM sync_marks WHERE entity = 'tasks_search'),
    strptime(run, '%Y%m%dT%H%M%SZ') - INTERVAL 7 DAYS
)
