SELECT 'int_order_items_enriched' AS model, 'intermediate' AS layer, count(*) AS row_count,
       sum(net)::DOUBLE AS revenue_ht, sum(margin)::DOUBLE AS margin
FROM @priced_lines
UNION ALL SELECT 'int_orders_financial_aggregated', 'intermediate', count(*), sum(net), sum(margin)
FROM @order_sums
UNION ALL SELECT 'mart_finance_dashboard', 'marts', count(*), sum(net), sum(margin) FROM @valued_orders
UNION ALL SELECT 'mart_marketing_attribution', 'marts', count(*), sum(net), sum(margin) FROM @credited_orders
UNION ALL SELECT 'mart_customer_lifetime_value', 'marts', count(*),
                 sum(lifetime_value_ht_eur::DECIMAL(18, 2)), sum(lifetime_margin_eur::DECIMAL(18, 2))
FROM @customer_lifetime_value
UNION ALL SELECT 'stg_customers', 'staging', count(*), NULL, NULL FROM raw_customers
UNION ALL SELECT 'stg_products', 'staging', count(*), NULL, NULL FROM raw_products
UNION ALL SELECT 'stg_orders', 'staging', count(*), NULL, NULL FROM raw_orders
UNION ALL SELECT 'stg_order_items', 'staging', count(*), NULL, NULL FROM raw_order_items
UNION ALL SELECT 'stg_web_sessions', 'staging', count(*), NULL, NULL FROM raw_web_sessions
UNION ALL SELECT 'stg_marketing_performance', 'staging', count(*), NULL, NULL FROM raw_marketing_performance
UNION ALL SELECT 'stg_email_engagement', 'staging', count(*), NULL, NULL FROM raw_email_engagement
