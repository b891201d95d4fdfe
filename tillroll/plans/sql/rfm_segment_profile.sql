WITH engaged AS (
    SELECT DISTINCT customer_id::VARCHAR AS engaged_id
    FROM raw_email_engagement
    WHERE event IN ('open', 'click')
      AND (SELECT max(order_date) + 1 FROM @delivered_orders) - date BETWEEN 1 AND 90
)
SELECT Customer_Segment, country, count(*) AS customers, avg(Recency) AS mean_recency,
       avg(Frequency) AS mean_frequency, sum(Monetary::DECIMAL(18, 2))::DOUBLE AS total_monetary,
       median(Monetary) AS median_monetary, count(engaged_id) AS email_engaged
FROM @rfm_segments JOIN @stage_customers USING (customer_id) LEFT JOIN engaged ON engaged_id = customer_id
WHERE Customer_Segment IS NOT NULL
GROUP BY ALL
