-- Completed milestones credited to their customer's latest deal before them.
SELECT
    deal_id,
    milestone_type,
    count(*) AS tasks,
    min(close_date) AS first_completed_at,
    max(close_date) AS last_completed_at,
    last_completed_at::DATE - closedate::DATE AS days_from_close
FROM (
    SELECT deal.id AS deal_id, closedate, milestone_type, close_date
    FROM current_tasks AS task
    JOIN gold_dim_customers ON pm_company_id = assigned_company_id
    JOIN current_deals AS deal ON company_id = crm_company_id AND closedate <= close_date
    WHERE milestone_type <> 'Other'
    QUALIFY row_number() OVER (PARTITION BY task.id ORDER BY closedate DESC, deal.id DESC) = 1
)
GROUP BY deal_id, closedate, milestone_type
