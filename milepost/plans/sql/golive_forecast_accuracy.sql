-- The errors of the flat 30-day forecast per cohort and quarter of sale.
SELECT
    customer_size_cohort,
    date_trunc('quarter', close_date)::DATE AS close_quarter,
    count(*) FILTER (days_close_to_golive >= 0) AS measured,
    count(*) FILTER (days_close_to_golive BETWEEN 0 AND 30) AS on_time,
    avg(days_close_to_golive - 30) FILTER (days_close_to_golive >= 0) AS mean_error_days,
    avg(abs(days_close_to_golive - 30)) FILTER (days_close_to_golive >= 0) AS mean_abs_error_days,
    count(*) FILTER (golive_date IS NULL AND close_date + INTERVAL 30 DAYS < TIMESTAMP '2025-07-01') AS past_due
FROM customer_onboardings
WHERE close_date IS NOT NULL
GROUP BY ALL
