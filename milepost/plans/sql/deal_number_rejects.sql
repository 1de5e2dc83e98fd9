-- The filled-in numeric texts of current deals that silver holds as null.
SELECT deal_id, field, raw_text, deal_url
FROM (
    SELECT
        deal_id,
        raw.deal_url,
        unnest(['amount', 'implementation_cost', 'daily_routes']) AS field,
        unnest([raw.amount, raw.implementation_cost, raw.daily_routes]) AS raw_text,
        unnest([clean.deal_amount, clean.implementation_cost, clean.daily_routes]) AS converted
    FROM current_deals AS raw
    JOIN silver_crm_deals AS clean ON deal_id = id
)
WHERE converted IS NULL AND regexp_matches(raw_text, '[^ \t\r\n]')
