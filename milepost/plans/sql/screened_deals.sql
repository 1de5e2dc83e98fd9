-- Every deal on a valid page with the first rule that it fails, or 'kept'.
SELECT
    run,
    record ->> '$.id' AS id,
    record -> '$.properties' AS properties,
    record ->> '$.properties.closedate' AS close_text,
    try_cast(if(
        contains(close_text, 'T'),
        regexp_extract(close_text, '^(\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1),
        regexp_extract(close_text, '^\d{4}-\d\d-\d\d')
    ) AS TIMESTAMP) AS closed_at,
    CASE
        WHEN closed_at IS NULL THEN 'no_closedate'
        WHEN closed_at < strptime(run, '%Y%m%dT%H%M%SZ') - INTERVAL 540 DAYS THEN 'too_old'
        WHEN lower(record ->> '$.properties.dealstage') = 'closedwon' THEN 'kept'
        ELSE 'not_won'
    END AS verdict
FROM valid_page_records
WHERE resource = 'deals'
