-- Per company, the latest completion of each of the nine milestones that has one, and its expected place.
SELECT
    assigned_company_id AS pm_company_id,
    milestone_type,
    list_position([
        'Welcome Email', 'IM Assignment', 'Welcome Call', 'Project Plan', 'Data Pull', 'Training',
        'Data Sign Off', 'Go Live', 'CS Handoff'
    ], milestone_type) AS place,
    max(close_date) AS completed_at
FROM current_tasks
WHERE assigned_company_id IS NOT NULL AND close_date IS NOT NULL AND place IS NOT NULL
GROUP BY ALL
