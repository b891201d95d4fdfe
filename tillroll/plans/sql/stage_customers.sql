SELECT id::VARCHAR AS customer_id, signup_date, first_acquisition_channel AS acquisition_channel, country,
       age AS customer_age, gender AS customer_gender
FROM raw_customers
