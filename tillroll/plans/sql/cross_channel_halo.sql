WITH revenue AS (
    SELECT channel, order_date, sum(net)::DOUBLE AS earned
    FROM @channel_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), spend AS (
    SELECT *, unnest((SELECT list(DISTINCT channel) FROM revenue)) AS revenue_channel,
           date + lag BETWEEN (SELECT min(order_date) FROM revenue) AND (SELECT max(order_date) FROM revenue)
               AS observed
    FROM (SELECT *, unnest([0, 1, 2]) AS lag FROM @daily_channel_spend)
)
SELECT spend.channel AS spend_channel, revenue_channel, lag, count(*) FILTER (observed) AS n_days,
       nullif(corr(spent, coalesce(earned, 0)) FILTER (observed), 'NaN') AS pearson_r
FROM spend LEFT JOIN revenue ON revenue.channel = revenue_channel AND order_date = date + lag
GROUP BY ALL
