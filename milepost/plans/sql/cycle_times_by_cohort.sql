-- Times to go-live and to handoff per cohort.
SELECT
    customer_size_cohort,
    count(*) AS onboardings,
    count(*) FILTER (days_close_to_golive >= 0) AS live,
    count(*) FILTER (days_close_to_golive < 0) AS live_before_close,
    avg(days_close_to_golive) FILTER (days_close_to_golive >= 0) AS avg_days_to_golive,
    quantile_cont(days_close_to_golive, 0.5) FILTER (days_close_to_golive >= 0) AS median_days_to_golive,
    quantile_cont(days_close_to_golive, 0.9) FILTER (days_close_to_golive >= 0) AS p90_days_to_golive,
    avg(days_golive_to_cs) FILTER (days_golive_to_cs >= 0) AS avg_days_to_cs
FROM customer_onboardings
GROUP BY customer_size_cohort
