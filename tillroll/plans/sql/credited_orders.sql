-- Valued order rows, once for each row of their session.
SELECT o.*, totals.net, totals.margin, coalesce(lower(utm_source), 'organic/direct') AS utm_source,
       coalesce(lower(utm_medium), 'none') AS utm_medium,
       coalesce(lower(utm_campaign), 'none') AS utm_campaign, device
FROM raw_orders o JOIN @order_sums totals USING (id) LEFT JOIN raw_web_sessions USING (session_id)
