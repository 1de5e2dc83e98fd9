-- The items of valid pages that are objects.
SELECT *
FROM (SELECT resource, run, unnest(items) AS record FROM judged_pages WHERE is_valid)
WHERE json_type(record) = 'OBJECT'
