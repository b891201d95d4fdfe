SELECT 'finance' AS page, unnest(['revenue_ht', 'margin', 'margin_rate']) AS measure, country AS label,
       order_month AS month, NULL::BIGINT AS month_index, unnest([revenue_ht, margin, margin_rate]) AS value
FROM @finance_summary
UNION ALL SELECT 'finance', 'failure_rate', country, NULL, NULL, failure_rate FROM @failure_rate_by_country
UNION ALL SELECT 'advertising', unnest(['revenue_ht', 'ad_spend_eur', 'roas']), channel, NULL, NULL,
                 unnest([revenue_ht, ad_spend_eur, roas])
FROM @channel_roas
UNION ALL SELECT 'crm', 'ltv_per_customer', NULL, cohort_month, month_index, ltv_per_customer
FROM @cohort_cumulative_ltv
UNION ALL SELECT 'crm', unnest(['customers', 'share']), Customer_Segment, NULL, NULL, unnest([customers, share])
FROM @segment_shares
