WITH spend AS (
    SELECT *, max(date) OVER (PARTITION BY channel) AS last_date, unnest(range(0, 100, 10)) AS decay_percent
    FROM @daily_channel_spend
), stocks AS (
    SELECT channel, decay_percent, r.date, revenue_ht,
           sum(spent * pow(decay_percent / 100, r.date - spend.date)) AS stock
    FROM spend LEFT JOIN @daily_revenue r ON r.date BETWEEN spend.date AND last_date
    GROUP BY ALL
)
SELECT channel, decay_percent::INTEGER AS decay_percent, count(date) AS n_days,
       nullif(corr(stock, revenue_ht), 'NaN') AS pearson_r
FROM stocks
GROUP BY ALL
