WITH per_message AS (
    SELECT date_trunc('month', min(date))::DATE AS email_month, email_type, list(event) AS events
    FROM raw_email_engagement
    GROUP BY email_id, email_type
)
SELECT email_month, email_type, count(*) AS messages, count(*) FILTER ('sent' IN events) AS sent,
       count(*) FILTER ('open' IN events) AS opened, count(*) FILTER ('click' IN events) AS clicked,
       count(*) FILTER ('bounce' IN events) AS bounced,
       count(*) FILTER ('unsubscribe' IN events) AS unsubscribed,
       opened / messages AS open_rate, clicked / messages AS click_rate
FROM per_message
GROUP BY email_month, email_type
