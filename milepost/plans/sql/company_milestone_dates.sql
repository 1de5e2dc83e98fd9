-- Each company's latest completion of the nine milestones.
SELECT pm_company_id, crm_company_id, dates.* EXCLUDE (pm_company_id)
FROM (
    SELECT assigned_company_id AS pm_company_id, milestone_type, close_date
    FROM current_tasks
    WHERE milestone_type <> 'Other'
) PIVOT (
    max(close_date) FOR milestone_type IN (
        'Welcome Email' AS welcome_email_date,
        'IM Assignment' AS im_assignment_date,
        'Welcome Call' AS welcome_call_date,
        'Project Plan' AS project_plan_date,
        'Data Pull' AS data_pull_date,
        'Training' AS training_date,
        'Data Sign Off' AS data_signoff_date,
        'Go Live' AS golive_date,
        'CS Handoff' AS cs_handoff_date
    )
) AS dates
LEFT JOIN gold_dim_customers USING (pm_company_id)
