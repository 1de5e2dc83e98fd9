-- Records and chains per run and resource, with the totals of the run.
SELECT
    *,
    (sum(records) OVER whole_run)::BIGINT AS run_records,
    count(*) OVER whole_run AS run_endpoints,
    count(*) FILTER (succeeded) OVER whole_run AS run_succeeded
FROM (
    SELECT
        run,
        resource,
        sum(records)::BIGINT AS records,
        count(*) AS chains,
        count(*) FILTER (stop_reason = 'failed') AS failed_chains,
        failed_chains = 0 AS succeeded
    FROM paging_stop_audit
    GROUP BY run, resource
)
WINDOW whole_run AS (PARTITION BY run)
