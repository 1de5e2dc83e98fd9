-- The distinct pairs of a current task and a list that it names.
SELECT task_id, list_id, id IS NOT NULL AS list_known, name AS list_name, subject_id AS project_id
FROM (SELECT DISTINCT id AS task_id, unnest(list_ids) AS list_id FROM current_tasks)
LEFT JOIN current_lists ON id = list_id
WHERE list_id IS NOT NULL
