SELECT customer_id::VARCHAR AS customer_id, max(max(order_date)) OVER () + 1 - max(order_date) AS Recency,
       count(DISTINCT id) AS Frequency, sum(worth)::DOUBLE AS Monetary
FROM @delivered_orders
GROUP BY customer_id
