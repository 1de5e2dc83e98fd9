-- Each request's last response, with its JSON document unless it failed, and the number of attempts.
SELECT
    * EXCLUDE (body),
    if(status < 400 AND json_valid(body), body, NULL)::JSON AS document,
    count(*) OVER request AS attempts
FROM (SELECT *, resource = 'deals' OR ends_with(resource, '/search') AS is_page FROM api_responses)
WINDOW request AS (
    PARTITION BY resource, run, if(is_page, [shard, page_no], NULL), if(is_page, NULL, request_id)
)
QUALIFY response_id = max(response_id) OVER request
