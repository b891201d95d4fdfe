SELECT channel, date, coalesce(sum(ad_spend), 0)::DOUBLE AS spent
FROM raw_marketing_performance
WHERE date IS NOT NULL AND channel IS NOT NULL
GROUP BY ALL
