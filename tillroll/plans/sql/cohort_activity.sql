SELECT cohort_month, month_index, active_customers FROM @cohort_cells
