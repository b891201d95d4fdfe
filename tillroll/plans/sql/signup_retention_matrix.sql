PIVOT (
    SELECT cohort_month, 'm' || month_index AS heading, active_customers / count(*) AS retention_rate
    FROM @cohort_activity JOIN raw_customers ON date_trunc('month', signup_date) = cohort_month
    GROUP BY cohort_month, month_index, active_customers
)
ON heading IN ('m0', 'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12', 'm13', 'm14',
               'm15', 'm16', 'm17', 'm18', 'm19', 'm20', 'm21', 'm22', 'm23')
USING max(retention_rate)
GROUP BY cohort_month
