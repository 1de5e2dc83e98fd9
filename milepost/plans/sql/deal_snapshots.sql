-- The newest row of each deal in each run, with times in UTC.
SELECT * REPLACE (
    timezone('UTC', lastmodifieddate) AS lastmodifieddate,
    timezone('UTC', closedate) AS closedate,
    timezone('UTC', createdate) AS createdate
)
FROM crm_deals
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY run, id
    ORDER BY lastmodifieddate DESC, company_id DESC, closedate DESC, daily_routes DESC, amount DESC,
        implementation_cost DESC, dealstage DESC, pipeline DESC, createdate DESC, dealname DESC,
        deal_url DESC, company_url DESC
)
