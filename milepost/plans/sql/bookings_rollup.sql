-- Current deals added up per month and cohort, per month, and in total.
SELECT
    ['month_cohort', 'month', 'total'][1 + grouping(close_month) + grouping(customer_size_cohort)] AS grain,
    close_month,
    customer_size_cohort,
    count(*) AS deals,
    count(DISTINCT crm_company_id) AS companies,
    count(deal_amount) AS priced_deals,
    sum(deal_amount) AS total_amount,
    sum(implementation_cost) AS total_implementation_cost
FROM (SELECT *, date_trunc('month', close_date)::DATE AS close_month FROM deals_with_cohort)
GROUP BY ROLLUP (close_month, customer_size_cohort)
HAVING count(*) > 0
