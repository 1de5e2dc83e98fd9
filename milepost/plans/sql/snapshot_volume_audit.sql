-- Rows and ids per growing raw table and run.
SELECT
    table_name,
    run,
    count(*) AS row_count,
    count(*) - count(id) AS null_ids,
    count(DISTINCT id) AS distinct_ids,
    max(copies) AS max_copies,
    distinct_ids / nullif(lag(distinct_ids) OVER (PARTITION BY table_name ORDER BY run), 0) AS id_ratio,
    run = max(run) OVER (PARTITION BY table_name) AS is_latest,
    epoch(strptime(max(run) OVER (), '%Y%m%dT%H%M%SZ') - strptime(run, '%Y%m%dT%H%M%SZ'))::BIGINT AS seconds_behind
FROM (SELECT *, count(id) OVER (PARTITION BY table_name, run, id) AS copies FROM raw_row_ids)
WHERE table_name NOT IN ('pm_task_statuses', 'pm_task_types')
GROUP BY table_name, run
