-- The newest row of each list in the greatest run.
SELECT id, subject_id, name, timeframe, owner_user_ids, roles_users
FROM pm_lists
WHERE id IS NOT NULL AND run = (SELECT max(run) FROM pm_lists)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC, subject_id DESC, name DESC,
        -- Within a list a null element must rank lowest too.
        [coalesce('+' || element, '') FOR element IN timeframe] DESC,
        [coalesce('+' || element, '') FOR element IN owner_user_ids] DESC,
        [
            if(entry IS NULL, [], [coalesce('+' || entry.key, ''), coalesce('+' || entry.value, '')])
            FOR entry IN roles_users
        ] DESC
)
