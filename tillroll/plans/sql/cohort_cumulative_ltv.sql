WITH cohorts AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month, count(*) AS cohort_customers
    FROM raw_customers
    GROUP BY ALL
), earned AS (
    SELECT cohort_month, month_index, sum(net) AS net FROM @valued_orders WHERE status = 'Delivered' GROUP BY ALL
)
SELECT cohort_month, month_index, cohort_customers, coalesce(net, 0)::DOUBLE AS revenue,
       (sum(coalesce(net, 0)) OVER (PARTITION BY cohort_month ORDER BY month_index))::DOUBLE
           AS cumulative_revenue,
       cumulative_revenue / cohort_customers AS ltv_per_customer
FROM (SELECT *, unnest(range(24)) AS month_index FROM cohorts) LEFT JOIN earned USING (cohort_month, month_index)
WHERE cohort_month + to_months(month_index)
      <= greatest((SELECT max(signup_date) FROM raw_customers), (SELECT max(order_date) FROM raw_orders))
