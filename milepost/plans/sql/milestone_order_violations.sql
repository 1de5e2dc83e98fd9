-- Each two milestones of a company whose calendar dates are the wrong way around.
SELECT
    pm_company_id,
    earlier.milestone_type AS expected_earlier,
    later.milestone_type AS expected_later,
    earlier.completed_at::DATE - later.completed_at::DATE AS days_early
FROM company_milestone_times AS earlier
JOIN company_milestone_times AS later USING (pm_company_id)
WHERE earlier.place < later.place AND days_early > 0
