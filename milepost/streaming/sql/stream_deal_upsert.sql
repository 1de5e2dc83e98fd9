-- Every deal ever landed, as the last run that held it had it.
SELECT
    deal_id, first_run, last_run, versions, crm_company_id, deal_name, deal_amount, daily_routes, close_date,
    last_modified_date
FROM (
    SELECT id, min(run) AS first_run, max(run) AS last_run, count(DISTINCT lastmodifieddate) AS versions
    FROM crm_deals
    GROUP BY id
)
JOIN converted_deal_snapshots ON deal_id = id AND run = last_run
