SELECT coalesce(utm_source, 'organic/direct') AS utm_source, coalesce(utm_medium, 'none') AS utm_medium,
       coalesce(utm_campaign, 'none') AS utm_campaign, device, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (id IS NOT NULL) AS converted_sessions,
       converted_sessions / sessions AS conversion_rate, coalesce(sum(net), 0)::DOUBLE AS revenue_ht,
       revenue_ht / sessions AS revenue_per_session
FROM @clean_sessions
LEFT JOIN (SELECT DISTINCT id, session_id FROM raw_orders) USING (session_id)
LEFT JOIN @order_sums USING (id)
WHERE reject_reason IS NULL
GROUP BY 1, 2, 3, 4
