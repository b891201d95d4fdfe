SELECT id::VARCHAR AS order_id, order_date, utm_source, utm_medium, utm_campaign, device,
       net::DOUBLE AS order_revenue_ht_eur, margin::DOUBLE AS order_net_margin_eur,
       coalesce(discount_code_used, 'NO_CODE') AS discount_code
FROM @credited_orders
