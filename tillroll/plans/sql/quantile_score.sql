SELECT id::VARCHAR AS order_id, net::DOUBLE AS revenue_ht,
       if(net IS NULL, NULL, 1 + len([e FOR e IN edges IF e < net * 100]))::INTEGER AS score
FROM (
    SELECT *, quantile_cont((net * 100)::DOUBLE, [0.25, 0.5, 0.75]) OVER () AS edges
    FROM @order_sums
    WHERE id IS NOT NULL
)
