SELECT id::VARCHAR AS order_id, utm_source, count(*) / sum(count(*)) OVER (PARTITION BY id) AS weight,
       weight * net AS revenue_ht
FROM @order_touches
GROUP BY id, net, utm_source
