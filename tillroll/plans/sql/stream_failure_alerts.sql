SELECT country, order_date + days_later AS window_end, count(*) AS orders,
       count(*) FILTER (status IN ('Cancelled', 'Returned')) AS failed_orders,
       failed_orders / count(*) AS failure_rate, count(*) >= 20 AND failed_orders * 10 >= count(*) AS alert
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_later FROM @customer_orders)
WHERE order_date IS NOT NULL
GROUP BY country, window_end
