-- Onboardings that are not live and have made no progress for over 30 days.
SELECT
    deal_id,
    pm_company_id,
    implementation_status,
    deal_amount,
    greatest(
        close_date, welcome_email_date, im_assignment_date, welcome_call_date, project_plan_date,
        data_pull_date, training_date, data_signoff_date, golive_date, cs_handoff_date
    ) AS last_progress_at,
    DATE '2025-07-01' - last_progress_at::DATE AS idle_days,
    (SELECT count(*) FROM current_tasks WHERE is_overdue AND assigned_company_id = pm_company_id) AS overdue_tasks
FROM customer_onboardings
WHERE implementation_status IN ('Pending Start', 'Started', 'In Progress') AND idle_days > 30
