-- Every current task with its linked customer, timeframe, days to complete and overdue flag.
SELECT
    task_id, pm_company_id, customer.crm_company_id, customer.customer_name, task_title, task_description,
    task_status, status_state, task_type, assigned_to,
    starts.instant AS timeframe_start, ends.instant AS timeframe_end, due_date, completed_at, created_at, updated_at,
    completed_at::DATE - created_at::DATE AS days_to_complete,
    is_overdue
FROM gold_fact_milestones AS fact
JOIN current_tasks ON id = task_id
LEFT JOIN dim_customers_linked AS customer USING (pm_company_id)
LEFT JOIN timeframe_instants AS starts ON starts.text = fact.timeframe[1]
LEFT JOIN timeframe_instants AS ends ON ends.text = fact.timeframe[2]
