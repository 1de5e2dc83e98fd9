-- The figures that the published task runs must show when they are read back.
SELECT
    run,
    strftime(strptime(run, '%Y%m%dT%H%M%SZ'), 'raw/pm/tasks_search/dt=%Y-%m-%d/hr=%H/run=') || run AS folder,
    count(*) AS records,
    count(DISTINCT id) AS distinct_ids,
    count(*) - count(close_date) AS null_close_dates,
    timezone('UTC', max(updated_at)) AS max_updated_at,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars,
    true AS committed
FROM pm_tasks
GROUP BY run
