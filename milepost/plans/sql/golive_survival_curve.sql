-- The Kaplan-Meier estimate of the share still waiting for go-live, per cohort.
WITH durations AS (
    SELECT
        customer_size_cohort,
        golive_date IS NOT NULL AS is_live,
        coalesce(days_close_to_golive, DATE '2025-07-01' - close_date::DATE) AS duration
    FROM customer_onboardings
    WHERE duration >= 0
),
drops AS (
    SELECT
        customer_size_cohort,
        duration AS days_since_close,
        (
            SELECT count(*)
            FROM durations
            WHERE customer_size_cohort = live.customer_size_cohort AND duration >= live.duration
        ) AS at_risk,
        count(*) AS went_live
    FROM durations AS live
    WHERE is_live
    GROUP BY customer_size_cohort, duration
)
SELECT
    *,
    product(1 - went_live / at_risk) OVER (PARTITION BY customer_size_cohort ORDER BY days_since_close) AS share_waiting
FROM drops
