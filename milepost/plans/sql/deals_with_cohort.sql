-- Current deals with their fleet-size cohort.
SELECT deal.*, coalesce(cohort, 'Unknown') AS customer_size_cohort
FROM silver_crm_deals AS deal
LEFT JOIN (
    -- Each cohort with its least and greatest number of daily routes.
    VALUES ('1-2 trucks', NULL, 2), ('3-14 trucks', 3, 14), ('15-49 trucks', 15, 49), ('50+ trucks', 50, NULL)
) AS cohorts (cohort, least_routes, most_routes)
    ON daily_routes BETWEEN coalesce(least_routes, daily_routes) AND coalesce(most_routes, daily_routes)
