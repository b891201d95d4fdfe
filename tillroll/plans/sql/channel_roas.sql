SELECT channel, coalesce(earned, 0)::DOUBLE AS revenue_ht, spent::DOUBLE AS ad_spend_eur,
       revenue_ht / nullif(ad_spend_eur, 0) AS roas
FROM (SELECT channel, sum(net) AS earned FROM @channel_orders GROUP BY ALL)
FULL JOIN (SELECT channel, sum(ad_spend) AS spent FROM raw_marketing_performance GROUP BY ALL) USING (channel)
