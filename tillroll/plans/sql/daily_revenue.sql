SELECT order_date AS date, sum(worth)::DOUBLE AS revenue_ht
FROM @delivered_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
