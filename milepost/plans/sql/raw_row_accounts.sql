-- Per raw table, what becomes of the rows of its greatest run.
SELECT
    table_name,
    max(run) AS run,
    count(run) AS raw_rows,
    count(*) FILTER (is_latest) AS run_rows,
    count(*) FILTER (is_latest AND id IS NULL) AS null_id_rows,
    count(id) FILTER (is_latest AND is_archived) AS archived_rows,
    count(id) FILTER (is_latest AND NOT is_archived)
        - count(DISTINCT id) FILTER (is_latest AND NOT is_archived) AS repeat_rows,
    count(DISTINCT id) FILTER (is_latest AND NOT is_archived) AS silver_rows
FROM unnest([
    'crm_deals', 'crm_companies', 'pm_companies', 'pm_users', 'pm_company_users', 'pm_lists', 'pm_tasks',
    'pm_task_statuses', 'pm_task_types'
]) AS names (table_name)
LEFT JOIN (
    SELECT *, run = max(run) OVER (PARTITION BY table_name) AS is_latest FROM raw_row_ids
) USING (table_name)
GROUP BY table_name
