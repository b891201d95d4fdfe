-- Every valued order with each of its customer's visits of the 30 days before; one direct touch if none.
SELECT id, coalesce(net, 0)::DOUBLE AS net, coalesce(lower(utm_source), 'organic/direct') AS utm_source,
       coalesce(order_date - date, 0) AS age
FROM (SELECT DISTINCT id, customer_id, order_date FROM raw_orders) o
JOIN @order_sums USING (id)
LEFT JOIN raw_web_sessions s ON s.customer_id = o.customer_id AND date BETWEEN order_date - 30 AND order_date
