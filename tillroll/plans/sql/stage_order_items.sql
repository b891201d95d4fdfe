SELECT item_id::VARCHAR AS item_id, order_id::VARCHAR AS order_id, product_id::VARCHAR AS product_id,
       quantity, item_status, unit_price_paid_ttc::DOUBLE AS unit_price_paid_ttc_eur,
       unit_tax_amount::DOUBLE AS unit_tax_amount_eur, unit_cost::DOUBLE AS unit_cost_eur
FROM raw_order_items
