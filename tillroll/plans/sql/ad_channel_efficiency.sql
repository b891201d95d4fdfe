WITH reported AS (
    SELECT date_trunc('month', date)::DATE AS report_month, channel,
           coalesce(sum(ad_spend), 0)::DOUBLE AS ad_spend_eur,
           coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM raw_marketing_performance
    WHERE date IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
), tracked AS (
    SELECT date_trunc('month', session_date)::DATE AS report_month, channel, count(*) AS sessions
    FROM @stage_web_sessions JOIN channel_map USING (utm_source)
    GROUP BY ALL
)
SELECT reported.*, coalesce(sessions, 0) AS tracked_sessions,
       clicks / nullif(impressions, 0) AS click_through_rate, ad_spend_eur / nullif(clicks, 0) AS cost_per_click,
       tracked_sessions / nullif(clicks, 0) AS tracked_share
FROM reported LEFT JOIN tracked USING (report_month, channel)
