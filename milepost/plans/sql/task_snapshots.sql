-- The newest live row of each task in each run.
SELECT *
FROM typed_task_rows
WHERE is_archived IS NOT TRUE
QUALIFY age_rank = min(age_rank) OVER (PARTITION BY run, id)
