SELECT order_id, order_date, order_status, country, customer_age, customer_gender, payment_method,
       discount_code, shipping_fees_eur, totals.* EXCLUDE (order_id)
FROM @stage_orders JOIN @order_financials totals USING (order_id) JOIN @stage_customers USING (customer_id)
