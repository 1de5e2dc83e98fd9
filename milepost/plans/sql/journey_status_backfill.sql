-- The journey's statuses as of each task run.
SELECT * RENAME (cutoff AS run) FROM journey_statuses_at_cutoffs WHERE cutoff IN (SELECT run FROM pm_tasks)
