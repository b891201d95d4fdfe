SELECT id::VARCHAR AS order_id, customer_id::VARCHAR AS customer_id, session_id, order_date,
       status AS order_status, payment_method, shipping_fees::DOUBLE AS shipping_fees_eur,
       coalesce(discount_code_used, 'NO_CODE') AS discount_code, worth::DOUBLE AS total_ht_eur, signup_date,
       cohort_month, order_month, month_index
FROM @delivered_orders
