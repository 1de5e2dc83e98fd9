-- Each entity's high-water mark before and after all captured responses.
SELECT
    entity,
    coalesce(sum(records), 0)::BIGINT AS records,
    timezone('UTC', updated_after) AS previous_mark,
    coalesce(max(mark_after), previous_mark) AS new_mark
FROM pm_run_marks
FULL JOIN sync_marks USING (entity)
GROUP BY entity, previous_mark
