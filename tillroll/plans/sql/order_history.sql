WITH states AS (
    SELECT DISTINCT id AS order_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, * EXCLUDE (id)
    FROM raw_orders
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id) FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY change_id DESC) = 1
), staged AS (
    SELECT order_id::VARCHAR AS order_id, changed_at, if(is_deleted, NULL, {
        customer_id: customer_id::VARCHAR, session_id: session_id, order_date: order_date, order_status: status,
        payment_method: payment_method, shipping_fees_eur: shipping_fees::DOUBLE,
        discount_code: coalesce(discount_code_used, 'NO_CODE')
    }) AS state
    FROM states
), turns AS (
    SELECT * FROM staged
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
)
SELECT order_id, count(state) OVER in_time AS version, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to, state.*
FROM turns
WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
QUALIFY state IS NOT NULL
