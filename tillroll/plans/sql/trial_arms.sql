-- Per email type: the size of the mailed and the held-out arm, and their mean revenue within 14 days.
WITH sales AS (
    WITH raw_orders AS (FROM trial_orders), raw_order_items AS (FROM trial_order_items)
    FROM @delivered_order_values
), outcomes AS (
    SELECT lower(trim(email_type)) AS email_type, held_out, (
        SELECT coalesce(sum(total_ht_eur), 0) FROM sales
        WHERE sales.customer_id = due.customer_id::VARCHAR AND order_date - trigger_date BETWEEN 0 AND 13
    ) AS revenue
    FROM (SELECT DISTINCT * FROM email_holdout) due
    WHERE held_out IS NOT NULL AND customer_id IN (SELECT id FROM raw_customers)
      AND trigger_date + 13 <= (SELECT max(order_date) FROM sales)
)
SELECT email_type, count(*) FILTER (NOT held_out), count(*) FILTER (held_out),
       avg(revenue) FILTER (NOT held_out), avg(revenue) FILTER (held_out)
FROM outcomes
GROUP BY email_type
