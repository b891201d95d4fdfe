-- Order rows of known customers, with the customer's attributes.
SELECT o.*, c.* EXCLUDE (id), date_trunc('month', signup_date)::DATE AS cohort_month,
       date_trunc('month', order_date)::DATE AS order_month,
       date_diff('month', cohort_month, order_month) AS month_index
FROM raw_orders o JOIN raw_customers c ON c.id = o.customer_id
