-- Buyers as of 180 days before the latest order, and what they spent until and after then.
SELECT customer_id::VARCHAR AS customer_id, sum(if(days_ago >= 180, worth, 0))::DOUBLE AS past_value,
       sum(if(days_ago < 180, worth, 0))::DOUBLE AS actual_value
FROM (SELECT *, max(order_date) OVER () - order_date AS days_ago FROM @delivered_orders)
GROUP BY customer_id
HAVING max(days_ago) >= 180
