WITH counts AS (
    SELECT order_month, country, count(*) AS n, count(*) FILTER (status IN ('Cancelled', 'Returned')) AS failed
    FROM @customer_orders
    WHERE order_month IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, nullif(sum(n) OVER whole_month - n, 0) AS m, sum(failed) OVER whole_month - failed AS others_failed,
           sum(failed) OVER whole_month / sum(n) OVER whole_month AS p
    FROM counts
    WINDOW whole_month AS (PARTITION BY order_month)
)
SELECT order_month, country, n AS orders, failed / n AS failure_rate, others_failed / m AS other_rate,
       (failure_rate - other_rate) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / m)), 0) AS z_score,
       coalesce(z_score >= 3, false) AS is_anomaly
FROM compared
