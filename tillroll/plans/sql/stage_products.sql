SELECT id::VARCHAR AS product_id, name AS product_name, category AS product_category,
       cost_price::DOUBLE AS cost_price_eur, retail_price::DOUBLE AS retail_price_ttc_eur
FROM raw_products
