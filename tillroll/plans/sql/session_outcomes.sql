-- Kept sessions of the last 90 days, and whether an order was placed in them.
SELECT session_id, EXISTS (FROM raw_orders o WHERE o.session_id = s.session_id) AS converted
FROM @clean_sessions s
WHERE reject_reason IS NULL
QUALIFY max(session_date) OVER () - session_date < 90
