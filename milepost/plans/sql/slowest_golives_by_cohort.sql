-- The ten slowest go-lives of each cohort.
SELECT
    customer_size_cohort,
    row_number() OVER (cohort ORDER BY days_close_to_golive DESC, deal_id, pm_company_id)::INTEGER AS place,
    deal_id,
    pm_company_id,
    days_close_to_golive,
    days_close_to_golive - avg(days_close_to_golive) OVER cohort AS days_over_average
FROM customer_onboardings
WHERE days_close_to_golive >= 0
WINDOW cohort AS (PARTITION BY customer_size_cohort)
QUALIFY place <= 10
