-- Distinct completed milestone tasks and their companies per week, over all runs.
SELECT
    date_trunc('week', close_date)::DATE AS week_start,
    milestone_type,
    count(DISTINCT id) AS tasks,
    count(DISTINCT assigned_company_id) AS companies
FROM typed_task_rows
WHERE close_date IS NOT NULL AND is_archived IS NOT TRUE AND milestone_type <> 'Other'
GROUP BY ALL
