SELECT grouping(order_month, country, status, payment_method)::INTEGER AS rolled_up, order_month, country,
       status AS order_status, payment_method, count(*) AS order_rows, count(DISTINCT id) AS distinct_orders,
       sum(net)::DOUBLE AS revenue_ht, sum(margin)::DOUBLE AS margin,
       median((net * 100)::DOUBLE) / 100 AS median_order_ht
FROM @valued_orders
GROUP BY CUBE (order_month, country, status, payment_method)
HAVING count(*) > 0
