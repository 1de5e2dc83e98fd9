-- Per onboarding, the days from the sale to the sales handoff and on to the welcome email or call.
SELECT
    deal_id,
    pm_company_id,
    close_date,
    sales_handoff_date,
    least(welcome_email_date, welcome_call_date) AS first_contact_date,
    sales_handoff_date::DATE - close_date::DATE AS days_close_to_handoff,
    first_contact_date::DATE - sales_handoff_date::DATE AS days_handoff_to_contact
FROM customer_onboardings
LEFT JOIN (
    SELECT assigned_company_id AS pm_company_id, max(close_date) AS sales_handoff_date
    FROM current_tasks
    WHERE milestone_type = 'Sales Handoff'
    GROUP BY assigned_company_id
) USING (pm_company_id)
