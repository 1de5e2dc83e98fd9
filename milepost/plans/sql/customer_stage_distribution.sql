-- Customers per stage.
SELECT customer_stage, count(*) AS customer_count FROM gold_dim_customers GROUP BY ALL
