WITH categories AS (
    SELECT o.customer_id::VARCHAR AS customer_id, category
    FROM raw_orders o JOIN @priced_lines l ON l.order_id = o.id JOIN raw_products p ON p.id = l.product_id
    WHERE status = 'Delivered' AND survives AND category IS NOT NULL
    GROUP BY o.customer_id, category
    QUALIFY row_number() OVER (PARTITION BY o.customer_id ORDER BY coalesce(sum(net), 0) DESC, category) = 1
), seen AS (
    SELECT customer_id, count(*) AS sessions, max(session_date) AS last_visit_date
    FROM @clean_sessions WHERE reject_reason IS NULL GROUP BY ALL
), mailed AS (
    SELECT customer_id::VARCHAR AS customer_id,
           max(date) FILTER (lower(event) IN ('open', 'click')) AS last_engaged_date,
           bool_or(lower(event) IN ('unsubscribe', 'bounce')) AS opted_out
    FROM raw_email_engagement GROUP BY ALL
)
SELECT customer_id, Customer_Segment, lifetime_orders_count, lifetime_value_ht_eur, category AS top_category,
       coalesce(sessions, 0) AS visits, last_visit_date, last_engaged_date, coalesce(opted_out, false) AS suppressed
FROM @customer_lifetime_value LEFT JOIN @rfm_segments USING (customer_id)
LEFT JOIN categories USING (customer_id) LEFT JOIN seen USING (customer_id) LEFT JOIN mailed USING (customer_id)
