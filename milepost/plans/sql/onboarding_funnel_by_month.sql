-- How far each month's onboardings have come.
SELECT
    date_trunc('month', close_date)::DATE AS close_month,
    count(*) AS onboardings,
    count(coalesce(cs_handoff_date, golive_date, welcome_call_date, welcome_email_date)) AS started,
    count(coalesce(cs_handoff_date, golive_date, welcome_call_date)) AS reached_call,
    count(coalesce(cs_handoff_date, golive_date)) AS reached_golive,
    count(cs_handoff_date) AS handed_off,
    reached_golive / onboardings AS golive_rate
FROM customer_onboardings
GROUP BY close_month
