-- Current staff with the lists they own and the roles they hold on current lists.
WITH held AS (
    SELECT entry.value AS user_id, entry.key AS role, count(DISTINCT id) AS lists
    FROM (SELECT id, unnest(roles_users) AS entry FROM current_lists)
    WHERE entry.key IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_id,
    full_name,
    email,
    (SELECT count(*) FROM bridge_list_owner AS owned WHERE owned.user_id = staff.user_id) AS owned_lists,
    (SELECT coalesce(sum(lists), 0)::BIGINT FROM held WHERE held.user_id = staff.user_id) AS role_assignments,
    (SELECT count(*) FROM held WHERE held.user_id = staff.user_id) AS distinct_roles,
    (SELECT role FROM held WHERE held.user_id = staff.user_id ORDER BY lists DESC, role LIMIT 1) AS main_role
FROM silver_pm_users AS staff
