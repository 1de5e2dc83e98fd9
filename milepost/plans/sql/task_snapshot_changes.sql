-- The tasks that differ between each run's snapshot and that of the run before.
WITH steps AS (
    SELECT run, lag(run) OVER (ORDER BY run) AS previous_run
    FROM (SELECT DISTINCT run FROM pm_tasks)
    QUALIFY previous_run IS NOT NULL
),
later AS (SELECT * FROM steps JOIN task_snapshots USING (run)),
earlier AS (SELECT steps.*, task.* EXCLUDE (run) FROM steps JOIN task_snapshots AS task ON task.run = previous_run)
SELECT
    run,
    id AS task_id,
    previous_run,
    CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    if(change_kind <> 'changed', NULL, concat_ws(
        ',',
        if(later.assigned_company_id IS DISTINCT FROM earlier.assigned_company_id, 'assigned_company_id', NULL),
        if(later.name IS DISTINCT FROM earlier.name, 'name', NULL),
        if(later.close_date IS DISTINCT FROM earlier.close_date, 'close_date', NULL),
        if(later.creation_date IS DISTINCT FROM earlier.creation_date, 'creation_date', NULL),
        if(later.due_date IS DISTINCT FROM earlier.due_date, 'due_date', NULL),
        if(later.status_id IS DISTINCT FROM earlier.status_id, 'status_id', NULL),
        if(later.type_id IS DISTINCT FROM earlier.type_id, 'type_id', NULL),
        if(later.assigned_user_id IS DISTINCT FROM earlier.assigned_user_id, 'assigned_user_id', NULL),
        if(later.created_by_user_id IS DISTINCT FROM earlier.created_by_user_id, 'created_by_user_id', NULL),
        if(later.closed_by_user_id IS DISTINCT FROM earlier.closed_by_user_id, 'closed_by_user_id', NULL),
        if(later.project_id IS DISTINCT FROM earlier.project_id, 'project_id', NULL),
        if(later.project_stage_id IS DISTINCT FROM earlier.project_stage_id, 'project_stage_id', NULL),
        if(later.number IS DISTINCT FROM earlier.number, 'number', NULL),
        if(later.visibility IS DISTINCT FROM earlier.visibility, 'visibility', NULL),
        if(later.ticket_key IS DISTINCT FROM earlier.ticket_key, 'ticket_key', NULL),
        if(later.list_ids IS DISTINCT FROM earlier.list_ids, 'list_ids', NULL),
        if(later.foreign_list_ids IS DISTINCT FROM earlier.foreign_list_ids, 'foreign_list_ids', NULL),
        if(later.timeframe IS DISTINCT FROM earlier.timeframe, 'timeframe', NULL),
        if(later.description IS DISTINCT FROM earlier.description, 'description', NULL)
    )) AS changed_columns
FROM later
FULL JOIN earlier USING (run, previous_run, id)
WHERE changed_columns IS DISTINCT FROM ''
