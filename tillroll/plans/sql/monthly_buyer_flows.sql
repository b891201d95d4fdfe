WITH active AS (
    SELECT customer_id, order_month, sum(worth) AS worth,
           order_month = min(order_month) OVER (PARTITION BY customer_id) AS is_new,
           (order_month - INTERVAL 1 MONTH)::DATE IN list(order_month) OVER (PARTITION BY customer_id) AS stayed,
           (order_month + INTERVAL 1 MONTH)::DATE IN list(order_month) OVER (PARTITION BY customer_id) AS stays
    FROM @delivered_orders
    WHERE order_month IS NOT NULL
    GROUP BY customer_id, order_month
), months AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM active
)
SELECT order_month, count(*) FILTER (is_new) AS new_buyers, count(*) FILTER (stayed) AS retained_buyers,
       count(*) FILTER (NOT is_new AND NOT stayed) AS reactivated_buyers,
       (SELECT count(*) FROM active a WHERE NOT a.stays AND a.order_month + INTERVAL 1 MONTH = months.order_month)
           AS lapsed_buyers,
       coalesce(sum(worth) FILTER (is_new), 0)::DOUBLE AS new_revenue,
       coalesce(sum(worth) FILTER (NOT is_new), 0)::DOUBLE AS returning_revenue
FROM months LEFT JOIN active USING (order_month)
GROUP BY order_month
