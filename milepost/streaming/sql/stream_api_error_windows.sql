-- Responses and errors per resource in five-minute windows that start every minute.
SELECT
    resource,
    date_trunc('minute', timezone('UTC', fetched_at)) - to_minutes(minutes_back) AS window_start,
    count(*) AS responses,
    count(*) FILTER (status = 429) AS rate_limited,
    count(*) FILTER (status >= 500) AS server_errors,
    count(*) FILTER (status >= 400) / count(*) AS error_share
FROM (SELECT resource, fetched_at, status, unnest(range(5)) AS minutes_back FROM api_responses)
GROUP BY ALL
