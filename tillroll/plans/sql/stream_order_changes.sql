SELECT date_trunc('month', o.order_date)::DATE AS order_month, o.order_status, count(*) AS orders,
       count(is_deleted) AS changed_orders
FROM @upsert_orders o LEFT JOIN @winning_changes USING (order_id)
GROUP BY ALL
