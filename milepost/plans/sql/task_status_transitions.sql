-- Per run, the tasks whose status differs from that in the last snapshot that held them.
SELECT
    later.run,
    earlier.status_id AS from_status_id,
    later.status_id AS to_status_id,
    origin.state AS from_state,
    destination.state AS to_state,
    count(*) AS tasks,
    count(*) FILTER (earlier.close_date IS NOT NULL AND later.close_date IS NULL) AS reopened
FROM task_snapshots AS later
ASOF JOIN task_snapshots AS earlier ON earlier.id = later.id AND earlier.run < later.run
LEFT JOIN current_lookups AS origin ON origin.entity = 'task_statuses' AND origin.id = earlier.status_id
LEFT JOIN current_lookups AS destination ON destination.entity = 'task_statuses' AND destination.id = later.status_id
WHERE earlier.status_id IS DISTINCT FROM later.status_id
GROUP BY ALL
