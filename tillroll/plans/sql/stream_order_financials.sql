SELECT * FROM @order_financials
