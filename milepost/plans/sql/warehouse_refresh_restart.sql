-- The journey's statuses before and during a stopped refresh, and after it has finished.
SELECT unnest(['before', 'stopped']) AS phase, * EXCLUDE (cutoff)
FROM journey_statuses_at_cutoffs
WHERE cutoff = '20250630'
UNION ALL
SELECT 'after', implementation_status, count(*), count(DISTINCT deal_id)
FROM customer_journey_summary
GROUP BY implementation_status
