-- Buyers as of 90 days before the latest order, and whether they then stayed away.
SELECT customer_id::VARCHAR AS customer_id, min(days_ago) >= 90 AS churned
FROM (SELECT *, max(order_date) OVER () - order_date AS days_ago FROM @delivered_orders)
GROUP BY customer_id
HAVING max(days_ago) >= 90
