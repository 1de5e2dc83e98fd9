-- Every current task with the first rule of the mapping table that fits it.
SELECT task_id, coalesce(label, 'Other') AS milestone_type, priority AS rule_priority
FROM (
    SELECT
        id AS task_id,
        (
            SELECT min(priority)
            FROM milestone_rules AS rule
            WHERE (rule.type_id IS NULL OR rule.type_id = task.type_id)
                AND (title_pattern IS NULL OR lower(task.name) LIKE title_pattern)
        ) AS priority
    FROM current_tasks AS task
)
LEFT JOIN milestone_rules USING (priority)
