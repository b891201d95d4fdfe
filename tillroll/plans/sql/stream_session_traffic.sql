WITH visits AS (
    SELECT session_id, date AS session_date, coalesce(lower(utm_source), 'organic/direct') AS utm_source,
           coalesce(max(pages_viewed), 0) AS most_pages
    FROM raw_web_sessions
    WHERE session_id IS NOT NULL AND date IS NOT NULL AND coalesce(pages_viewed, 1) >= 1
    GROUP BY ALL
)
SELECT session_date, utm_source, count(*) AS sessions, sum(most_pages)::BIGINT AS pages,
       count(*) FILTER (most_pages = 1) AS single_page_sessions
FROM visits
GROUP BY ALL
