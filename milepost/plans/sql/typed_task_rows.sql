-- All ranked task rows with the milestone type that their title names; the first fitting rule wins.
SELECT
    *,
    CASE
        WHEN regexp_matches(lower(name), 'cs handoff|customer success handoff') THEN 'CS Handoff'
        WHEN regexp_matches(lower(name), '(?s)welcome.*call|discovery call|kickoff|kick-off') THEN 'Welcome Call'
        WHEN regexp_matches(lower(name), '(?s)welcome.*email') THEN 'Welcome Email'
        WHEN regexp_matches(lower(name), 'im assignment|implementation manager') THEN 'IM Assignment'
        WHEN regexp_matches(lower(name), 'project plan') THEN 'Project Plan'
        WHEN regexp_matches(lower(name), 'data import|data cut|data complete|data pull|data extract') THEN 'Data Pull'
        WHEN regexp_matches(lower(name), 'data sign|data approval') THEN 'Data Sign Off'
        WHEN regexp_matches(lower(name), 'training') THEN 'Training'
        WHEN regexp_matches(lower(name), 'go live|go-live|golive') THEN 'Go Live'
        WHEN regexp_matches(lower(name), 'sales handoff') THEN 'Sales Handoff'
        ELSE 'Other'
    END AS milestone_type
FROM ranked_task_rows
