SELECT cohort_month, first_acquisition_channel AS acquisition_channel, month_index, signups,
       count(DISTINCT customer_id) AS active_customers, active_customers / signups AS retention_rate
FROM @delivered_orders
JOIN (
    SELECT id AS customer_id,
           count(*) OVER (PARTITION BY date_trunc('month', signup_date), first_acquisition_channel) AS signups
    FROM raw_customers
) USING (customer_id)
WHERE month_index >= 0
GROUP BY 1, 2, 3, 4
