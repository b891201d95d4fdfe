WITH signups AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month, first_acquisition_channel AS channel,
           count(*) AS customers
    FROM raw_customers
    GROUP BY ALL
), spend AS (
    SELECT date_trunc('month', date)::DATE AS cohort_month, channel, sum(ad_spend) AS spent
    FROM raw_marketing_performance
    GROUP BY ALL
), earned AS (
    SELECT cohort_month, first_acquisition_channel AS channel, month_index, margin,
           sum(margin) OVER (PARTITION BY cohort_month, channel ORDER BY month_index) AS margin_so_far
    FROM @valued_orders
    WHERE status = 'Delivered' AND month_index >= 0
)
SELECT cohort_month, channel, customers, spent::DOUBLE AS ad_spend_eur, spent / customers AS cost_per_customer,
       coalesce(sum(margin), 0)::DOUBLE AS lifetime_margin,
       min(month_index) FILTER (margin_so_far >= spent) AS payback_month
FROM signups JOIN spend USING (cohort_month, channel) LEFT JOIN earned USING (cohort_month, channel)
WHERE spent > 0
GROUP BY ALL
