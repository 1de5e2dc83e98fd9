-- Scanned deals per run and verdict.
SELECT
    run,
    count(verdict) AS scanned,
    count(*) FILTER (verdict = 'no_closedate') AS no_closedate,
    count(*) FILTER (verdict = 'too_old') AS too_old,
    count(*) FILTER (verdict = 'not_won') AS not_won,
    count(*) FILTER (verdict = 'kept') AS kept
FROM (SELECT DISTINCT run FROM api_responses WHERE resource = 'deals')
LEFT JOIN screened_deals USING (run)
GROUP BY run
