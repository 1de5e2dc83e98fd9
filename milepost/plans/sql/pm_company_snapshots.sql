-- The newest live row of each PM company in each run, with its creation time in UTC.
SELECT * REPLACE (timezone('UTC', created_at) AS created_at)
FROM pm_companies
WHERE id IS NOT NULL AND is_archived IS NOT TRUE
QUALIFY 1 = row_number() OVER (
    PARTITION BY run, id
    ORDER BY updated_at DESC, is_archived DESC, crm_id DESC, name DESC, created_at DESC, description DESC
)
