WITH touches AS (
    SELECT customer_id, converts, coalesce(channel, 'Other') AS channel
    FROM @journey_touches LEFT JOIN channel_map USING (utm_source)
), players AS (
    SELECT channel, count(DISTINCT customer_id) AS journeys,
           count(DISTINCT customer_id) FILTER (converts) AS conversions,
           1 << (row_number() OVER (ORDER BY channel) - 1) AS flag, (count(*) OVER ())::INTEGER AS n
    FROM touches
    GROUP BY channel
), channel_sets AS (
    SELECT bit_or(flag) AS used, any_value(converts) AS converts
    FROM touches JOIN players USING (channel)
    GROUP BY customer_id
), coalitions AS (
    SELECT members, bit_count(members)::INTEGER AS size, coalesce(avg(converts::INTEGER), 0) AS worth
    FROM (SELECT unnest(range(1 << count(*))) AS members FROM players)
    LEFT JOIN channel_sets ON used & members = used
    GROUP BY members
)
SELECT channel, journeys, conversions,
       sum((joined.worth - others.worth) * factorial(others.size) * factorial(n - joined.size) / factorial(n))
           AS shapley_value
FROM players
JOIN coalitions others ON others.members & flag = 0
JOIN coalitions joined ON joined.members = others.members | flag
GROUP BY ALL
