-- Delivered order rows of known customers, valued over all their lines.
SELECT *
FROM @customer_orders
JOIN (SELECT order_id AS id, coalesce(sum(net), 0) AS worth FROM @priced_lines GROUP BY order_id) USING (id)
WHERE status = 'Delivered'
