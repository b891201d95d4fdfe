SELECT customer_id, Frequency AS frequency, row_number() OVER (ORDER BY Frequency, customer_id) AS frequency_rank
FROM @rfm_metrics
