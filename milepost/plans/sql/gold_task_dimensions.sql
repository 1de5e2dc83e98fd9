-- Current task statuses and task types.
SELECT entity, id, name, icon, if(entity = 'task_statuses', state, NULL) AS state
FROM current_lookups
WHERE entity IN ('task_statuses', 'task_types')
