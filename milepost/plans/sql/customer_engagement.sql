-- Contacts, work and recent activity per current PM company.
SELECT
    company.id AS pm_company_id,
    (SELECT count(*) FROM silver_pm_company_users AS contact WHERE contact.pm_company_id = company.id) AS contacts,
    count(close_date) AS completed_tasks,
    count(task.id) - count(close_date) AS open_tasks,
    count(*) FILTER (is_overdue) AS overdue_tasks,
    count(*) FILTER (close_date >= TIMESTAMP '2025-06-01' AND close_date < TIMESTAMP '2025-07-01') AS completed_30_days,
    greatest(
        max(creation_date) FILTER (creation_date < TIMESTAMP '2025-07-01'),
        max(close_date) FILTER (close_date < TIMESTAMP '2025-07-01')
    ) AS last_activity_at
FROM current_pm_companies AS company
LEFT JOIN current_tasks AS task ON task.assigned_company_id = company.id
GROUP BY company.id
