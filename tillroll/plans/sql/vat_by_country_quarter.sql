SELECT country, date_trunc('quarter', order_date)::DATE AS quarter_start, count(*) AS line_count,
       count(*) FILTER (coalesce(unit_tax_amount, 0) <> expected_tax) AS mismatched_lines,
       sum(coalesce(tax, 0))::DOUBLE AS charged_tax_eur,
       sum(expected_tax * quantity)::DOUBLE AS expected_tax_eur,
       sum(coalesce(tax, 0) - expected_tax * quantity)::DOUBLE AS tax_gap_eur
FROM @rated_lines
WHERE survives AND status = 'Delivered' AND per_mille IS NOT NULL AND gross IS NOT NULL
GROUP BY ALL
