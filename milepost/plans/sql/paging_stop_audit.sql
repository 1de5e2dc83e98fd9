-- Where and why each chain stopped.
SELECT
    resource,
    run,
    shard,
    coalesce(max(ending) FILTER (page_no = stop_page), 'open') AS stop_reason,
    stop_page,
    count(*) FILTER (is_valid) AS valid_pages,
    sum(if(is_valid, len([1 FOR item IN items IF json_type(item) = 'OBJECT']), 0))::BIGINT AS records,
    count(*) FILTER (page_no > stop_page) AS void_pages,
    (sum(attempts) - count(*))::BIGINT AS retries
FROM judged_pages
GROUP BY resource, run, shard, stop_page
