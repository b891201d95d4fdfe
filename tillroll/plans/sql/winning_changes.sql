-- The newest change of each order, under staged names.
SELECT order_id::VARCHAR AS order_id, customer_id::VARCHAR AS customer_id, session_id, order_date,
       status AS order_status, payment_method, shipping_fees::DOUBLE AS shipping_fees_eur,
       coalesce(discount_code_used, 'NO_CODE') AS discount_code, is_deleted
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
