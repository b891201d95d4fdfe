WITH buyers AS (
    SELECT first_acquisition_channel AS acquisition_channel, list_sort(list(DISTINCT order_date)) AS dates,
           max(max(order_date)) OVER () AS latest
    FROM @delivered_orders
    WHERE order_date IS NOT NULL
    GROUP BY customer_id, acquisition_channel
), durations AS (
    SELECT acquisition_channel, coalesce(dates[2], latest) - dates[1] AS days,
           (sum(count(*)) OVER (PARTITION BY acquisition_channel ORDER BY days DESC))::BIGINT AS at_risk,
           count(dates[2]) AS repeaters
    FROM buyers
    GROUP BY acquisition_channel, days
)
SELECT *, 1 - product(1 - repeaters / at_risk) OVER (PARTITION BY acquisition_channel ORDER BY days)
              AS repeat_probability
FROM durations
WHERE repeaters > 0
