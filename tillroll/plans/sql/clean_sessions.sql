WITH validated AS (
    SELECT *,
           CASE WHEN session_id IS NULL THEN 'missing_id'
                WHEN session_date IS NULL THEN 'missing_date'
                WHEN pages_viewed < 1 THEN 'no_pages'
           END AS fault
    FROM @stage_web_sessions
)
SELECT * EXCLUDE (fault), coalesce(fault, if(row_number() OVER rivals > 1, 'repeated_id', NULL)) AS reject_reason
FROM validated
WINDOW rivals AS (
    PARTITION BY session_id, fault
    ORDER BY session_date, customer_id, utm_source, utm_medium, utm_campaign, device, pages_viewed
)
