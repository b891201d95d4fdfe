SELECT order_month, country, count(*) AS orders, sum(net)::DOUBLE AS revenue_ht,
       sum(o.margin)::DOUBLE AS margin, sum(o.margin) / nullif(sum(net), 0) AS margin_rate
FROM @valued_orders o
GROUP BY ALL
