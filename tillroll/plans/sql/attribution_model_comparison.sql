WITH claims AS (
    SELECT *, (age = max(age) OVER (PARTITION BY id))::INTEGER AS is_first,
           (age = min(age) OVER (PARTITION BY id))::INTEGER AS is_last, pow(0.5, age / 7) AS decayed
    FROM @order_touches
), shares AS (
    SELECT utm_source, net * is_first / sum(is_first) OVER its_order AS first_touch,
           net * is_last / sum(is_last) OVER its_order AS last_touch, net / count(*) OVER its_order AS linear,
           net * decayed / sum(decayed) OVER its_order AS time_decay
    FROM claims
    WINDOW its_order AS (PARTITION BY id)
)
SELECT utm_source, sum(COLUMNS(* EXCLUDE (utm_source))) FROM shares GROUP BY utm_source
