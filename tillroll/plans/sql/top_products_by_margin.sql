WITH sold AS (
    SELECT id, name, category, coalesce(sum(quantity), 0) AS units, coalesce(sum(net), 0) AS net,
           coalesce(sum(margin), 0) AS earned
    FROM @priced_lines JOIN raw_products ON id = product_id
    WHERE survives
    GROUP BY ALL
)
SELECT id::VARCHAR AS product_id, name AS product_name, category AS product_category, units::BIGINT AS units,
       net::DOUBLE AS revenue_ht, earned::DOUBLE AS margin,
       rank() OVER (PARTITION BY category ORDER BY earned DESC) AS margin_rank,
       earned / nullif(sum(earned) OVER (PARTITION BY category), 0) AS category_share
FROM sold
QUALIFY margin_rank <= 10
