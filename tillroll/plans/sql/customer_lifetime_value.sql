SELECT c.id::VARCHAR AS customer_id, c.signup_date, date_trunc('month', c.signup_date)::DATE AS cohorte_mois,
       c.first_acquisition_channel AS acquisition_channel, c.country, count(o.id) AS lifetime_orders_count,
       coalesce(sum(net), 0)::DOUBLE AS lifetime_value_ht_eur,
       coalesce(sum(margin), 0)::DOUBLE AS lifetime_margin_eur,
       max(order_date) - min(order_date) AS customer_active_duration_days
FROM raw_customers c LEFT JOIN @valued_orders o ON o.customer_id = c.id AND status = 'Delivered'
GROUP BY ALL
