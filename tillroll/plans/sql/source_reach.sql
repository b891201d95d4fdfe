WITH visits AS (
    SELECT coalesce(lower(utm_source), 'organic/direct') AS utm_source, date, customer_id
    FROM raw_web_sessions
    WHERE date IS NOT NULL AND customer_id IS NOT NULL
)
SELECT utm_source, session_date, count(*) AS sessions_30d, count(DISTINCT customer_id) AS customers_30d
FROM (SELECT DISTINCT utm_source, date AS session_date FROM visits) JOIN visits USING (utm_source)
WHERE date BETWEEN session_date - 29 AND session_date
GROUP BY ALL
