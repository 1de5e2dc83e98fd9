-- Customers' current contacts with their full names.
SELECT DISTINCT ON (id)
    id AS company_user_id, company_id AS pm_company_id, email, first_name, last_name,
    concat(first_name, ' ', last_name) AS full_name
FROM pm_company_users
WHERE id IS NOT NULL AND run = (SELECT max(run) FROM pm_company_users)
ORDER BY updated_at DESC, company_id DESC, email DESC, first_name DESC, last_name DESC
