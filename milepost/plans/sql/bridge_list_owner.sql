-- The distinct pairs of a current list and an owner.
SELECT list_id, user_id, full_name AS owner_name
FROM (SELECT DISTINCT id AS list_id, unnest(owner_user_ids) AS user_id FROM current_lists)
LEFT JOIN silver_pm_users USING (user_id)
WHERE user_id IS NOT NULL
