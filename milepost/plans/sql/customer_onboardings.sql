-- The distinct pairs of deal and PM company in the journey.
SELECT DISTINCT * EXCLUDE (customer_name, deal_url, company_url) FROM customer_journey_summary
