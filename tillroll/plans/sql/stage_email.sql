SELECT email_id::VARCHAR AS email_id, customer_id::VARCHAR AS customer_id, date AS email_date, email_type,
       event AS email_event
FROM raw_email_engagement
