-- The runs that an unbroken PM extraction lands.
SELECT
    entity,
    run,
    'raw/pm/' || entity || strftime(strptime(run, '%Y%m%dT%H%M%SZ'), '/dt=%Y-%m-%d/hr=%H/run=') || run AS folder,
    records,
    true AS committed,
    mark_after
FROM pm_run_marks
