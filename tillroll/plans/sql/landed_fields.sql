-- Landed lines below the header, with their eight unquoted fields as the list f; null for a broken line.
SELECT *,
       if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}'),
          [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)],
          NULL) AS f
FROM landing_csv
WHERE line_no > 1
