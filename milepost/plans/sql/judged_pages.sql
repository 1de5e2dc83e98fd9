-- Every page with its items, why it would stop its chain, where the chain does stop, and its validity.
WITH unwrapped AS (
    SELECT
        *,
        CASE
            WHEN resource = 'deals' THEN json_extract(document, '$.results[*]')
            WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN json_array_length(document, '$.data') > 0 THEN json_extract(document, '$.data[*]')
            ELSE json_extract(document, '$.items[*]')
        END AS items
    FROM final_responses
    WHERE is_page
),
ended AS (
    SELECT
        *,
        CASE
            WHEN document IS NULL THEN 'failed'
            WHEN coalesce(len(items), 0) = 0 THEN 'empty'
            WHEN resource = 'deals' AND coalesce(document ->> '$.paging.next.after', '') = '' THEN 'last'
            WHEN resource <> 'deals' AND len(items) < page_size THEN 'last'
        END AS ending
    FROM unwrapped
)
SELECT
    *,
    min(page_no) FILTER (ending IS NOT NULL) OVER (PARTITION BY resource, run, shard) AS stop_page,
    coalesce(page_no < stop_page OR (page_no = stop_page AND ending = 'last'), stop_page IS NULL) AS is_valid
FROM ended
