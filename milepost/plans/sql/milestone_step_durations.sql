-- The number and duration of the steps from one milestone to the one completed next.
SELECT from_milestone, to_milestone, count(*) AS companies, avg(elapsed) AS avg_hours, median(elapsed) AS median_hours
FROM (
    SELECT
        lag(milestone_type) OVER path AS from_milestone,
        milestone_type AS to_milestone,
        (epoch_us(completed_at) - epoch_us(lag(completed_at) OVER path)) / 3600e6 AS elapsed
    FROM company_milestone_times
    WINDOW path AS (PARTITION BY pm_company_id ORDER BY completed_at, place)
)
WHERE from_milestone IS NOT NULL
GROUP BY ALL
