SELECT DISTINCT * FROM @changed_orders
