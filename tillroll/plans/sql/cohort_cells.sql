SELECT cohort_month, month_index, count(*) AS order_rows, count(DISTINCT customer_id) AS active_customers
FROM @delivered_orders
WHERE month_index IS NOT NULL
GROUP BY ALL
