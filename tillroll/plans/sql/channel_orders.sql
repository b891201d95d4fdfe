-- Last-click order rows with the ad channel of their source, or the source itself if it has none.
SELECT order_date, coalesce(channel, utm_source) AS channel, coalesce(net, 0) AS net
FROM @credited_orders LEFT JOIN channel_map USING (utm_source)
