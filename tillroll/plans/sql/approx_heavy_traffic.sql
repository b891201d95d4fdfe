SELECT dimension, value, count(*) AS sessions
FROM (UNPIVOT @stage_web_sessions ON customer_id, utm_campaign INTO NAME dimension VALUE value)
GROUP BY dimension, value
HAVING sessions * 100 >= (SELECT count(*) FROM raw_web_sessions)
