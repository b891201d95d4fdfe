WITH exported_orders AS (
    SELECT * REPLACE (id::VARCHAR AS id, customer_id::VARCHAR AS customer_id) FROM raw_orders
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name, line_no, reject_reason) FROM @import_orders_csv WHERE reject_reason IS NULL
), delivered_orders AS (
    SELECT * FROM exported_orders WHERE id NOT IN (SELECT order_id FROM @winning_changes)
    UNION ALL SELECT * EXCLUDE (is_deleted) FROM @winning_changes WHERE NOT is_deleted
), delivered_items AS (
    SELECT COLUMNS('_id$')::VARCHAR, quantity, item_status, COLUMNS('^unit_') FROM raw_order_items
    UNION ALL
    SELECT COLUMNS('_id$'), quantity, item_status, COLUMNS('^unit_')::DECIMAL(12, 2)
    FROM @import_order_items_csv WHERE reject_reason IS NULL
), text_customers AS (
    SELECT * REPLACE (id::VARCHAR AS id) FROM raw_customers
), built AS @build_warehouse, refreshed AS (
    WITH raw_orders AS (FROM delivered_orders), raw_order_items AS (FROM delivered_items),
         raw_customers AS (FROM text_customers)
    FROM @build_warehouse
), phases AS (
    SELECT 'built' AS phase, * FROM built
    UNION ALL SELECT 'loaded', * FROM built WHERE layer <> 'staging'
    UNION ALL SELECT 'loaded', * FROM refreshed WHERE layer = 'staging'
    UNION ALL SELECT 'refreshed', * FROM refreshed
)
SELECT phase, 'ecommerce_' || layer AS namespace, model, row_count, revenue_ht, margin FROM phases
