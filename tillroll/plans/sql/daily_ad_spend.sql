SELECT date, coalesce(sum(ad_spend), 0)::DOUBLE AS ad_spend_eur
FROM raw_marketing_performance
WHERE date IS NOT NULL
GROUP BY ALL
