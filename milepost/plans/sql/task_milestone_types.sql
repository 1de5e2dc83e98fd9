-- The milestone type of every current task.
SELECT id AS task_id, name AS task_title, milestone_type FROM current_tasks
