SELECT item_id::VARCHAR AS item_id, order_id::VARCHAR AS order_id, product_id::VARCHAR AS product_id,
       quantity, item_status, gross::DOUBLE AS total_ttc_eur, due::DOUBLE AS total_tax_eur,
       (gross - due)::DOUBLE AS total_ht_eur, cost::DOUBLE AS total_cost_eur,
       (gross - due - cost)::DOUBLE AS net_margin_eur, country, per_mille / 1000 AS vat_rate
FROM (SELECT *, if(per_mille IS NULL, tax, expected_tax * quantity) AS due FROM @rated_lines)
