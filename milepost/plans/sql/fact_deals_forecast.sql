-- Every current deal with its linked customers and a go-live expected 30 days after the sale.
SELECT
    deal_id, crm_company_id, customer_name, deal.* EXCLUDE (deal_id, crm_company_id, deal_url, company_url),
    close_date + INTERVAL 720 HOURS AS expected_golive_date
FROM silver_crm_deals AS deal
LEFT JOIN dim_customers_linked USING (crm_company_id)
