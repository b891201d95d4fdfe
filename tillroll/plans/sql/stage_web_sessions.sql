SELECT session_id, customer_id::VARCHAR AS customer_id, date AS session_date, lower(COLUMNS('utm_.*')),
       device, pages_viewed
FROM raw_web_sessions
