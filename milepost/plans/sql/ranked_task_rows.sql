-- All task rows with an id, times in UTC, ranked from the newest within their run and id.
SELECT
    * REPLACE (
        timezone('UTC', updated_at) AS updated_at,
        timezone('UTC', close_date) AS close_date,
        timezone('UTC', creation_date) AS creation_date,
        timezone('UTC', due_date) AS due_date
    ),
    row_number() OVER (
        PARTITION BY run, id
        ORDER BY updated_at DESC, is_archived DESC, assigned_company_id DESC, name DESC, close_date DESC,
            creation_date DESC, due_date DESC, status_id DESC, type_id DESC, assigned_user_id DESC,
            created_by_user_id DESC, closed_by_user_id DESC, project_id DESC, project_stage_id DESC,
            number DESC, visibility DESC, ticket_key DESC,
            -- Within a list a null element must rank lowest too.
            [coalesce('+' || element, '') FOR element IN list_ids] DESC,
            [coalesce('+' || element, '') FOR element IN foreign_list_ids] DESC,
            [coalesce('+' || element, '') FOR element IN timeframe] DESC,
            description DESC
    ) AS age_rank
FROM pm_tasks
WHERE id IS NOT NULL
