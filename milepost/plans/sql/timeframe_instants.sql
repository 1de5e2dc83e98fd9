-- Each text that occurs in a timeframe and is readable, with the time that its first 19 characters name.
SELECT DISTINCT text, try_strptime(left(text, 19), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS instant
FROM (SELECT unnest(timeframe) AS text FROM pm_lists UNION ALL SELECT unnest(timeframe) FROM pm_tasks)
WHERE regexp_full_match(left(text, 19), '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d)?')
