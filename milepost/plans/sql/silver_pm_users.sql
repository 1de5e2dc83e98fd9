-- Current staff with their full names.
SELECT DISTINCT ON (id) id AS user_id, email, first_name, last_name, concat(first_name, ' ', last_name) AS full_name
FROM pm_users
WHERE id IS NOT NULL AND run = (SELECT max(run) FROM pm_users)
ORDER BY updated_at DESC, email DESC, first_name DESC, last_name DESC
