-- Load and pace per assignee.
SELECT
    assigned_user_id,
    full_name AS assigned_to,
    count(*) AS tasks,
    count(*) - count(close_date) AS open_tasks,
    count(*) FILTER (is_overdue) AS overdue_tasks,
    count(DISTINCT assigned_company_id) AS customers,
    avg(close_date::DATE - creation_date::DATE) AS avg_days_to_complete
FROM current_tasks
LEFT JOIN silver_pm_users ON user_id = assigned_user_id
GROUP BY ALL
