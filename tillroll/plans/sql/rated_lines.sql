-- Order lines with the unit tax that their customer's country expects, worked out in whole numbers.
SELECT line.*, status, order_date, country,
       CASE country WHEN 'France' THEN 200 WHEN 'Belgique' THEN 210 WHEN 'Suisse' THEN 81 END AS per_mille,
       (unit_price_paid_ttc * 100)::BIGINT AS cents,
       sign(cents) * ((2 * abs(cents) * per_mille + 1000 + per_mille) // (2 * (1000 + per_mille))) * 0.01
           AS expected_tax
FROM @priced_lines line LEFT JOIN (SELECT DISTINCT * FROM @customer_orders) o ON o.id = line.order_id
