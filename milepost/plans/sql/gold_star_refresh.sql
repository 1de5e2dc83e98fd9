-- The rows and distinct keys of each gold object.
SELECT 'dim_customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_key) AS distinct_keys
FROM gold_dim_customers
UNION ALL
SELECT 'dim_users', count(*), count(DISTINCT user_id) FROM silver_pm_users
UNION ALL
SELECT 'dim_task_statuses', count(*), count(DISTINCT id) FROM current_lookups WHERE entity = 'task_statuses'
UNION ALL
SELECT 'dim_task_types', count(*), count(DISTINCT id) FROM current_lookups WHERE entity = 'task_types'
UNION ALL
SELECT 'fact_deals', count(*), count(DISTINCT deal_id) FROM gold_fact_deals
UNION ALL
SELECT 'fact_implementation_milestones', count(*), count(DISTINCT task_id) FROM gold_fact_milestones
UNION ALL
SELECT 'view_customer_journey_summary', count(*), count(DISTINCT deal_id) FROM customer_journey_summary
