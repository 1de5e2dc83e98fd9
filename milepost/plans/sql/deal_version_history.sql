-- Each longest stretch of consecutive runs in which a deal kept the four tracked values.
WITH runs AS (
    SELECT run, row_number() OVER (ORDER BY run) AS run_no, lead(run) OVER (ORDER BY run) AS next_run
    FROM (SELECT DISTINCT run FROM crm_deals)
),
stretches AS (
    SELECT
        *,
        run_no - row_number() OVER (
            PARTITION BY id, company_id, closedate, amount, daily_routes ORDER BY run
        ) AS stretch
    FROM deal_snapshots
    JOIN runs USING (run)
)
SELECT
    id AS deal_id,
    row_number() OVER (PARTITION BY id ORDER BY min(run)) AS version_no,
    min(run) AS from_run,
    arg_max_null(next_run, run) AS to_run,
    to_run IS NULL AS is_current,
    company_id, closedate, amount, daily_routes
FROM stretches
GROUP BY id, company_id, closedate, amount, daily_routes, stretch
