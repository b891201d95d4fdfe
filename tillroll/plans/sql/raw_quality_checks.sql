WITH counts AS (
    SELECT 'raw_customers' AS table_name, count(*) AS checked_rows,
           count(id) - count(DISTINCT id) AS repeated_key, count(*) - count(signup_date) AS missing_date
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) AS checked_rows, count(id) - count(DISTINCT id) AS repeated_key
    FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_orders' AS table_name, count(*) AS checked_rows,
           count(o.id) - count(DISTINCT o.id) AS repeated_key, count(*) - count(order_date) AS missing_date,
           count(customer_id) - count(c.id) AS unknown_customer,
           count(session_id) FILTER (NOT EXISTS (FROM raw_web_sessions s WHERE s.session_id = o.session_id))
               AS unknown_session,
           count(*) FILTER (NOT EXISTS (FROM raw_order_items WHERE order_id = o.id)) AS no_lines,
           count(*) FILTER (order_date < signup_date) AS before_signup
    FROM raw_orders o LEFT JOIN raw_customers c ON c.id = customer_id
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS table_name, count(*) AS checked_rows,
           count(item_id) - count(DISTINCT item_id) AS repeated_key,
           count(order_id) FILTER (order_id NOT IN (SELECT id FROM raw_orders)) AS unknown_order,
           count(product_id) FILTER (product_id NOT IN (SELECT id FROM raw_products)) AS unknown_product
    FROM raw_order_items
    UNION ALL BY NAME
    SELECT 'raw_web_sessions' AS table_name, count(*) AS checked_rows,
           count(session_id) - count(DISTINCT session_id) AS repeated_key, count(*) - count(date) AS missing_date,
           count(customer_id) FILTER (customer_id NOT IN (SELECT id FROM raw_customers)) AS unknown_customer
    FROM raw_web_sessions
    UNION ALL BY NAME
    SELECT 'raw_marketing_performance' AS table_name, count(*) AS checked_rows,
           count(date || channel) - count(DISTINCT date || channel) AS repeated_key,
           count(*) - count(date) AS missing_date
    FROM raw_marketing_performance
    UNION ALL BY NAME
    SELECT 'raw_email_engagement' AS table_name, count(*) AS checked_rows, count(*) - count(date) AS missing_date,
           count(customer_id) FILTER (customer_id NOT IN (SELECT id FROM raw_customers)) AS unknown_customer
    FROM raw_email_engagement
)
SELECT table_name, check_name, checked_rows, failing_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, checked_rows)) INTO NAME check_name VALUE failing_rows)
