SELECT file_name, feed, count(*) AS line_count, count(*) - count(reject_reason) AS accepted,
       count(*) FILTER (reject_reason = 'bad_shape') AS bad_shape,
       count(*) FILTER (reject_reason = 'bad_value') AS bad_value,
       count(*) FILTER (reject_reason = 'missing_id') AS missing_id
FROM (
    SELECT file_name, 'orders' AS feed, reject_reason FROM @import_orders_csv
    UNION ALL SELECT file_name, 'order_items', reject_reason FROM @import_order_items_csv
)
GROUP BY ALL
