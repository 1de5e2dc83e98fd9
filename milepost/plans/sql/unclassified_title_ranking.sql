-- The 50 titles without a milestone that the most companies use.
SELECT row_number() OVER (ORDER BY companies DESC, tasks DESC, title)::INTEGER AS place, *
FROM (
    SELECT
        trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS title,
        count(DISTINCT assigned_company_id) AS companies,
        count(*) AS tasks
    FROM current_tasks
    WHERE milestone_type = 'Other'
    GROUP BY title
)
WHERE title <> ''
QUALIFY place <= 50
