-- Each customer's distinct visit days and sources, through the day of their first delivered order.
SELECT DISTINCT customer_id, date, lower(utm_source) AS utm_source, first_order IS NOT NULL AS converts
FROM raw_web_sessions
LEFT JOIN (
    SELECT customer_id, min(order_date) AS first_order FROM raw_orders WHERE status = 'Delivered' GROUP BY ALL
) USING (customer_id)
WHERE customer_id IS NOT NULL AND date <= coalesce(first_order, date)
