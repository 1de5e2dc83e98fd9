-- The kept deals of every run whose association is missing, failed, empty or ambiguous.
SELECT run, deal_id, issue, company_id, companies
FROM (
    SELECT
        deal.run,
        id AS deal_id,
        company_id,
        if(document IS NULL, NULL, coalesce(json_array_length(document, '$.results'), 0))::BIGINT AS companies,
        CASE
            WHEN request_id IS NULL THEN 'not_asked'
            WHEN document IS NULL THEN 'failed'
            WHEN company_id IS NULL THEN 'no_company'
            WHEN companies > 1 THEN 'several_companies'
        END AS issue
    FROM (SELECT DISTINCT run, id, company_id FROM crm_extract_deals WHERE id IS NOT NULL) AS deal
    LEFT JOIN final_responses AS answer ON resource = 'associations' AND answer.run = deal.run AND request_id = id
)
WHERE issue IS NOT NULL
