-- Order lines with exact amounts, and whether they count towards their order.
SELECT *,
       quantity * unit_price_paid_ttc AS gross,
       quantity * unit_tax_amount AS tax,
       gross - tax AS net,
       quantity * unit_cost AS cost,
       net - cost AS margin,
       coalesce(item_status <> 'Cancelled', false) AS survives
FROM raw_order_items
