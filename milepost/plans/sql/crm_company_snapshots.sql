-- The newest row of each CRM company in each run, with times in UTC.
SELECT * REPLACE (
    timezone('UTC', lastmodifieddate) AS lastmodifieddate, timezone('UTC', createdate) AS createdate
)
FROM crm_companies
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY run, id
    ORDER BY lastmodifieddate DESC, name DESC, domain DESC, createdate DESC, current_software DESC,
        company_url DESC
)
