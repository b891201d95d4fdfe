-- Order rows of known customers, with the totals of their surviving lines.
SELECT * FROM @customer_orders JOIN @order_sums USING (id)
