SELECT customer_id::VARCHAR AS customer_id, count(*) AS lifetime_orders_count,
       coalesce(sum(net), 0)::DOUBLE AS lifetime_value_ht_eur,
       coalesce(sum(margin), 0)::DOUBLE AS lifetime_margin_eur,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM @valued_orders
WHERE status = 'Delivered'
GROUP BY ALL
