SELECT id::VARCHAR AS order_id, e.email_id::VARCHAR AS email_id, email_type,
       order_date - date AS days_since_click, coalesce(net, 0)::DOUBLE AS revenue_ht
FROM raw_orders
JOIN raw_email_engagement e USING (customer_id)
LEFT JOIN @order_sums USING (id)
WHERE status = 'Delivered' AND event = 'click' AND days_since_click BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY id ORDER BY date DESC, e.email_id DESC, email_type) = 1
