-- The successfully fetched companies that a kept deal of the same run refers to.
SELECT
    run,
    request_id AS id,
    'https://crm.example/contacts/7001/record/0-2/' || request_id AS company_url,
    document ->> '$.properties.name' AS name,
    document ->> '$.properties.domain' AS domain,
    document ->> '$.properties.current_software' AS current_software,
    document ->> '$.properties.createdate' AS createdate,
    document ->> '$.properties.lastmodifieddate' AS lastmodifieddate
FROM final_responses AS answer
WHERE resource = 'companies'
    AND document IS NOT NULL
    AND EXISTS (SELECT 1 FROM crm_extract_deals WHERE run = answer.run AND company_id = request_id)
