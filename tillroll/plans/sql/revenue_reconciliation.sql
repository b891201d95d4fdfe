WITH per_order AS (
    SELECT order_id AS id, sum(net) FILTER (survives) AS kept, sum(net) FILTER (NOT survives) AS dropped
    FROM @priced_lines
    GROUP BY order_id
), explained AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, coalesce(kept, 0) AS kept,
           coalesce(dropped, 0) AS dropped, status IS NOT DISTINCT FROM 'Delivered' AS delivered,
           EXISTS (FROM raw_customers c WHERE c.id = o.customer_id) AS known,
           (SELECT greatest(count(*), 1) FROM raw_web_sessions s WHERE s.session_id = o.session_id) AS credits
    FROM raw_orders o LEFT JOIN per_order USING (id)
)
SELECT order_month,
       sum(if(known, kept, 0))::DOUBLE AS finance_revenue,
       sum(if(known AND delivered, kept, 0))::DOUBLE AS lifetime_revenue,
       sum(if(known AND NOT delivered, kept, 0))::DOUBLE AS undelivered_revenue,
       sum(if(known, 0, kept))::DOUBLE AS unknown_customer_revenue,
       sum(kept * (credits - 1))::DOUBLE AS repeated_session_revenue,
       sum(kept * credits)::DOUBLE AS attribution_revenue,
       sum(if(known AND delivered, dropped, 0))::DOUBLE AS dropped_line_revenue,
       sum(if(known AND delivered, kept + dropped, 0))::DOUBLE AS analysis_revenue
FROM explained
GROUP BY order_month
