-- Per PM entity and run with records: how many there are, and the high-water mark after the run.
SELECT
    entity,
    run,
    records,
    greatest(
        max(newest) OVER so_far,
        coalesce(timezone('UTC', updated_after), strptime(min(run) OVER so_far, '%Y%m%dT%H%M%SZ') - INTERVAL 7 DAYS)
    ) AS mark_after
FROM (
    SELECT
        replace(resource, '/', '_') AS entity,
        run,
        count(*) AS records,
        max(
            try_cast(time.clock AS TIMESTAMP)
            - to_minutes(coalesce(try_cast(time.sign || time.hours AS INTEGER) * 60, 0))
            - to_minutes(coalesce(try_cast(time.sign || time.minutes AS INTEGER), 0))
        ) AS newest
    FROM (
        SELECT *, regexp_extract(
            [text FOR text IN record ->> ['updated_at', 'updatedAt', 'modifiedAt'] IF text <> ''][1],
            '^(\d{4}-\d\d-\d\d(?:$|[T ]\d\d:\d\d:\d\d(?:\.\d+)?))(?:Z|([+-])(\d\d):(\d\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS time
        FROM valid_page_records
        WHERE resource <> 'deals'
    )
    GROUP BY ALL
)
LEFT JOIN sync_marks USING (entity)
WINDOW so_far AS (PARTITION BY entity ORDER BY run)
