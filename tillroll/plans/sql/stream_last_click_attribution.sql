SELECT order_date, utm_source, count(*) AS credited_orders, coalesce(sum(net), 0)::DOUBLE AS revenue_ht
FROM @credited_orders
GROUP BY ALL
