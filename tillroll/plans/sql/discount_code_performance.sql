WITH savings AS (
    SELECT order_id AS id, sum(retail_price * quantity - gross) AS saved
    FROM @priced_lines JOIN raw_products ON raw_products.id = product_id
    WHERE survives
    GROUP BY order_id
)
SELECT coalesce(discount_code_used, 'NO_CODE') AS discount_code, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, coalesce(sum(net), 0)::DOUBLE AS revenue_ht,
       coalesce(sum(o.margin), 0)::DOUBLE AS margin, coalesce(sum(saved), 0)::DOUBLE AS discount_ttc_eur,
       coalesce(sum(o.margin), 0) / nullif(sum(net), 0) AS margin_rate
FROM @valued_orders o LEFT JOIN savings USING (id)
WHERE status = 'Delivered'
GROUP BY ALL
