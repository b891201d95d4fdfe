SELECT date, channel, ad_spend::DOUBLE AS ad_spend_eur, impressions, clicks
FROM raw_marketing_performance
