-- Per run and resource, the requests that were repeated, what came of them and the time between their attempts.
WITH requests AS (
    SELECT
        run,
        resource,
        count(*) AS attempts,
        last(status ORDER BY response_id) AS final_status,
        epoch(max(fetched_at) - min(fetched_at)) AS seconds
    FROM (SELECT *, resource = 'deals' OR ends_with(resource, '/search') AS is_page FROM api_responses)
    GROUP BY run, resource, if(is_page, [shard, page_no], NULL), if(is_page, NULL, request_id)
)
SELECT
    run,
    resource,
    count(*) AS requests,
    count(*) FILTER (attempts > 1) AS retried,
    count(*) FILTER (attempts > 1 AND final_status < 400) AS recovered,
    count(*) FILTER (attempts = 1 AND final_status >= 400) AS refused_without_retry,
    max(attempts) AS most_attempts,
    sum(seconds) AS retry_seconds
FROM requests
GROUP BY run, resource
