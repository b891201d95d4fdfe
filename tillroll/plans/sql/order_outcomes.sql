-- Settled orders of the last 90 days, and whether they failed.
SELECT DISTINCT id::VARCHAR AS order_id, status <> 'Delivered' AS failed
FROM raw_orders
WHERE status IN ('Delivered', 'Cancelled', 'Returned')
QUALIFY max(order_date) OVER () - order_date < 90
