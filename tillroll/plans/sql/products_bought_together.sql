WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM @priced_lines
    WHERE survives AND product_id IN (SELECT id FROM raw_products)
      AND order_id IN (SELECT id FROM raw_orders WHERE status = 'Delivered')
), pairs AS (
    SELECT a.product_id AS product, b.product_id AS companion, count(*) AS shared
    FROM baskets a JOIN baskets b USING (order_id)
    GROUP BY ALL
), holding AS (SELECT product AS id, shared AS baskets FROM pairs WHERE product = companion)
SELECT product::VARCHAR AS product_id, companion::VARCHAR AS companion_id,
       row_number() OVER (PARTITION BY product ORDER BY shared DESC, companion) AS companion_rank,
       shared AS shared_baskets, shared / own.baskets AS confidence,
       confidence / (other.baskets / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM pairs JOIN holding own ON own.id = product JOIN holding other ON other.id = companion
WHERE product <> companion
QUALIFY companion_rank <= 10
