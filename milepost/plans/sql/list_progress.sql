-- Every current list with the state of its tasks.
SELECT
    list.id AS list_id,
    list.name AS list_name,
    count(task.id) AS tasks,
    count(close_date) AS completed_tasks,
    count(*) FILTER (is_overdue) AS overdue_tasks,
    completed_tasks / nullif(tasks, 0) AS completed_share,
    max(close_date) AS last_completed_at
FROM current_lists AS list
LEFT JOIN bridge_task_list AS bridge ON bridge.list_id = list.id
LEFT JOIN current_tasks AS task ON task.id = bridge.task_id
GROUP BY list.id, list.name
