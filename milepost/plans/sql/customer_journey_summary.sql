-- Each row of the deal fact with the milestone dates, status and cycle times of each of its PM companies.
SELECT
    deal_id, deal.crm_company_id, pm_company_id, deal.customer_name, customer_size_cohort, deal_amount,
    implementation_cost, daily_routes, close_date,
    dates.* EXCLUDE (pm_company_id, crm_company_id),
    CASE coalesce(cs_handoff_date, golive_date, welcome_call_date, welcome_email_date, close_date)
        WHEN cs_handoff_date THEN 'Complete'
        WHEN golive_date THEN 'Go Live Complete'
        WHEN welcome_call_date THEN 'In Progress'
        WHEN welcome_email_date THEN 'Started'
        WHEN close_date THEN 'Pending Start'
        ELSE 'Unknown'
    END AS implementation_status,
    golive_date::DATE - close_date::DATE AS days_close_to_golive,
    cs_handoff_date::DATE - golive_date::DATE AS days_golive_to_cs,
    deal_url, company_url
FROM gold_fact_deals AS deal
LEFT JOIN gold_dim_customers USING (crm_company_id)
LEFT JOIN company_milestone_dates AS dates USING (pm_company_id)
