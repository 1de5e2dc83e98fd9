-- Tasks opened, closed and still open per milestone type and day.
WITH spans AS (
    SELECT
        milestone_type,
        creation_date::DATE AS opened_on,
        if(close_date IS NULL, DATE 'infinity', greatest(close_date::DATE, opened_on)) AS closed_on
    FROM current_tasks
    WHERE creation_date < TIMESTAMP '2025-07-01'
),
calendar AS (
    SELECT
        milestone_type,
        unnest(generate_series(min(opened_on), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS calendar_day
    FROM spans
    GROUP BY milestone_type
)
SELECT
    milestone_type,
    calendar_day,
    count(*) FILTER (opened_on = calendar_day) AS opened,
    count(*) FILTER (closed_on = calendar_day) AS closed,
    count(*) FILTER (opened_on <= calendar_day AND closed_on > calendar_day) AS backlog,
    count(*) FILTER (closed_on BETWEEN calendar_day - 6 AND calendar_day) AS closed_7_days
FROM calendar
JOIN spans USING (milestone_type)
GROUP BY ALL
