WITH validated AS (
    SELECT *,
           CASE WHEN f IS NULL THEN 'bad_shape'
                WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,10}') THEN 'bad_value'
                WHEN len([a FOR a IN f[6:8] IF NOT regexp_full_match(a, '-?[0-9]{1,10}(\.[0-9]{1,2})?')]) > 0
                    THEN 'bad_value'
                WHEN f[1] IS NULL THEN 'missing_id'
           END AS reject_reason,
           if(reject_reason IS NULL, f, NULL) AS good
    FROM @landed_fields
    WHERE feed = 'order_items'
)
SELECT file_name, line_no, good[1] AS item_id, good[2] AS order_id, good[3] AS product_id,
       good[4]::BIGINT AS quantity, good[5] AS item_status, good[6]::DOUBLE AS unit_price_paid_ttc,
       good[7]::DOUBLE AS unit_tax_amount, good[8]::DOUBLE AS unit_cost, reject_reason
FROM validated
