SELECT id::VARCHAR AS order_id, line_count AS total_items_ordered, gross::DOUBLE AS order_revenue_ttc_eur,
       net::DOUBLE AS order_revenue_ht_eur, tax::DOUBLE AS order_tax_eur,
       cost::DOUBLE AS order_total_cost_eur, margin::DOUBLE AS order_net_margin_eur
FROM @order_sums
