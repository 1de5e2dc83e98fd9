-- The kept deals of every run with their first company, links and properties.
SELECT
    deal.run,
    id,
    document ->> '$.results[0].toObjectId' AS company_id,
    'https://crm.example/contacts/7001/record/0-3/' || id AS deal_url,
    'https://crm.example/contacts/7001/record/0-2/' || company_id AS company_url,
    properties ->> 'dealname' AS dealname,
    properties ->> 'amount' AS amount,
    properties ->> 'implementation_cost' AS implementation_cost,
    properties ->> 'daily_routes' AS daily_routes,
    properties ->> 'closedate' AS closedate,
    properties ->> 'createdate' AS createdate,
    properties ->> 'dealstage' AS dealstage,
    properties ->> 'pipeline' AS pipeline,
    properties ->> 'lastmodifieddate' AS lastmodifieddate
FROM screened_deals AS deal
LEFT JOIN final_responses AS answer ON resource = 'associations' AND answer.run = deal.run AND request_id = id
WHERE verdict = 'kept'
