WITH classified AS (
    SELECT DISTINCT id, date_trunc('month', order_date)::DATE AS order_month, coalesce(net, 0) AS net,
           CASE WHEN session_id IN (SELECT session_id FROM raw_web_sessions WHERE utm_source IS NOT NULL)
                    THEN 'tagged_session'
                WHEN session_id IN (SELECT session_id FROM raw_web_sessions) THEN 'untagged_session'
                WHEN session_id IS NOT NULL THEN 'unknown_session'
                ELSE 'no_session_id'
           END AS tracking
    FROM raw_orders JOIN @order_sums USING (id)
)
SELECT order_month, tracking, count(*) AS orders, sum(net)::DOUBLE AS revenue_ht,
       sum(net) / nullif(sum(sum(net)) OVER (PARTITION BY order_month), 0) AS revenue_share
FROM classified
GROUP BY order_month, tracking
