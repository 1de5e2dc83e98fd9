-- The journey's statuses from the runs up to each task run, and from those before 30 June 2025.
WITH cutoffs AS (
    SELECT
        cutoff,
        (SELECT max(run) FROM crm_deals WHERE run <= cutoff) AS deal_run,
        (SELECT max(run) FROM crm_companies WHERE run <= cutoff) AS crm_run,
        (SELECT max(run) FROM pm_companies WHERE run <= cutoff) AS pm_run,
        (SELECT max(run) FROM pm_tasks WHERE run <= cutoff) AS task_run
    FROM (SELECT run AS cutoff FROM pm_tasks UNION SELECT '20250630')
),
links AS (
    SELECT cutoff, crm.id AS company_id, pm.id AS pm_company_id
    FROM cutoffs
    JOIN pm_company_snapshots AS pm ON pm.run = pm_run
    JOIN crm_company_snapshots AS crm ON crm.run = crm_run AND crm.id = pm.crm_id
),
reached AS (
    SELECT cutoff, assigned_company_id AS pm_company_id, list(DISTINCT milestone_type) AS milestones
    FROM cutoffs
    JOIN task_snapshots ON run = task_run AND close_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    cutoff,
    CASE
        WHEN 'CS Handoff' IN milestones THEN 'Complete'
        WHEN 'Go Live' IN milestones THEN 'Go Live Complete'
        WHEN 'Welcome Call' IN milestones THEN 'In Progress'
        WHEN 'Welcome Email' IN milestones THEN 'Started'
        ELSE if(closedate IS NULL, 'Unknown', 'Pending Start')
    END AS implementation_status,
    count(*) AS journey_rows,
    count(DISTINCT deal.id) AS deals
FROM cutoffs
JOIN deal_snapshots AS deal ON deal.run = deal_run
LEFT JOIN (SELECT cutoff, company_id FROM links) USING (cutoff, company_id)
LEFT JOIN links USING (cutoff, company_id)
LEFT JOIN reached USING (cutoff, pm_company_id)
GROUP BY ALL
