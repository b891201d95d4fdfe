SELECT country, count(*) AS orders, count(*) FILTER (status IN ('Cancelled', 'Returned')) AS failed_orders,
       failed_orders / count(*) AS failure_rate
FROM @customer_orders
GROUP BY country
