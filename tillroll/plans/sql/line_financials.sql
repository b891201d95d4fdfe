SELECT item_id::VARCHAR AS item_id, order_id::VARCHAR AS order_id, product_id::VARCHAR AS product_id,
       quantity, item_status, gross::DOUBLE AS total_ttc_eur, tax::DOUBLE AS total_tax_eur,
       net::DOUBLE AS total_ht_eur, cost::DOUBLE AS total_cost_eur, margin::DOUBLE AS net_margin_eur
FROM @priced_lines
