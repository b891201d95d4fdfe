SELECT 'retention' AS analysis, strftime(cohort_month, '%Y-%m') AS label, month_index AS period,
       retention_rate AS value
FROM @cohort_retention
UNION ALL SELECT 'correlation', 'ad_spend', lag, pearson_r FROM @lagged_correlation
UNION ALL SELECT 'segments', Customer_Segment, 0, share FROM @segment_shares
