-- Exact totals of each order's surviving lines.
SELECT order_id AS id, count(*) AS line_count, sum(gross) AS gross, sum(tax) AS tax, sum(net) AS net,
       sum(cost) AS cost, sum(margin) AS margin
FROM @priced_lines
WHERE survives
GROUP BY order_id
