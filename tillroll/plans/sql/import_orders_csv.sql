WITH validated AS (
    SELECT *,
           CASE WHEN f IS NULL THEN 'bad_shape'
                WHEN f[4] IS DISTINCT FROM strftime(try_cast(f[4] AS DATE), '%Y-%m-%d') THEN 'bad_value'
                WHEN NOT regexp_full_match(f[4], '[0-9]{4}-..-..') OR f[4] LIKE '0000%' THEN 'bad_value'
                WHEN NOT regexp_full_match(f[7], '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'bad_value'
                WHEN f[1] IS NULL THEN 'missing_id'
           END AS reject_reason,
           if(reject_reason IS NULL, f, NULL) AS good
    FROM @landed_fields
    WHERE feed = 'orders'
)
SELECT file_name, line_no, good[1] AS id, good[2] AS customer_id, good[3] AS session_id,
       good[4]::DATE AS order_date, good[5] AS status, good[6] AS payment_method,
       good[7]::DOUBLE AS shipping_fees, good[8] AS discount_code_used, reject_reason
FROM validated
