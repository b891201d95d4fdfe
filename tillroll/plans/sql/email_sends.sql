-- Per email type, the distinct days on which a customer was sent one.
SELECT coalesce(lower(trim(email_type)), 'untyped') AS email_type, count(DISTINCT (customer_id, date)) AS sends
FROM raw_email_engagement
WHERE lower(trim(event)) = 'sent' AND customer_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1
