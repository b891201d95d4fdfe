WITH cells AS @cohort_activity
SELECT cell.cohort_month, cell.month_index, cell.active_customers, base.active_customers AS cohort_size,
       cell.active_customers / base.active_customers AS retention_rate
FROM cells cell
LEFT JOIN (FROM cells WHERE month_index = (SELECT min(month_index) FROM cells)) base USING (cohort_month)
