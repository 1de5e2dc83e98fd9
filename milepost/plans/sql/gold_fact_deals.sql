-- Every current deal with each customer row of its CRM company.
SELECT
    deal_id, crm_company_id, customer_name, customer_stage, deal_name, deal_amount, implementation_cost,
    daily_routes, deal_stage, pipeline, close_date, create_date, last_modified_date, customer_size_cohort,
    deal_url, company_url
FROM deals_with_cohort
LEFT JOIN gold_dim_customers USING (crm_company_id)
