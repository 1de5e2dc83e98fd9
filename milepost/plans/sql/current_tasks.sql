-- The task snapshot of the greatest run, and whether each task is overdue at the time of the reports.
SELECT *, close_date IS NULL AND coalesce(due_date < TIMESTAMP '2025-07-01', false) AS is_overdue
FROM task_snapshots
WHERE run = (SELECT max(run) FROM pm_tasks)
