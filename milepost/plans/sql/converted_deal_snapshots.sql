-- Every deal snapshot under business names, with its numbers converted where they are well spelled.
SELECT
    run,
    id AS deal_id,
    company_id AS crm_company_id,
    dealname AS deal_name,
    if(isfinite(money[1]), money[1], NULL) AS deal_amount,
    if(isfinite(money[2]), money[2], NULL) AS implementation_cost,
    if(regexp_full_match(texts[3], '[+-]?[0-9]+'), try_cast(texts[3] AS BIGINT), NULL) AS daily_routes,
    dealstage AS deal_stage,
    pipeline,
    closedate AS close_date,
    createdate AS create_date,
    lastmodifieddate AS last_modified_date,
    deal_url,
    company_url
FROM (
    SELECT
        *,
        [trim(text, E' \t\r\n') FOR text IN [amount, implementation_cost, daily_routes]] AS texts,
        [
            if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(text AS DOUBLE), NULL)
            FOR text IN texts
        ] AS money
    FROM deal_snapshots
)
