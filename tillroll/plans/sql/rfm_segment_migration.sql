WITH dated AS (
    SELECT *, max(order_date) OVER () - order_date AS days_ago FROM @delivered_orders
), buyers AS (
    SELECT days_back, customer_id::VARCHAR AS customer_id, min(days_ago) AS idle, count(DISTINCT id) AS orders
    FROM dated JOIN (VALUES (0), (90)) runs (days_back) ON days_ago >= days_back
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY days_back ORDER BY orders, customer_id) AS place FROM buyers
), segmented AS (
    SELECT days_back, customer_id, place > median(place) OVER (PARTITION BY days_back) AS frequent,
           if(idle <= median(idle) OVER (PARTITION BY days_back),
              if(frequent, 'Champions / Loyal Customers', 'New Customers / Potential'),
              if(frequent, 'At Risk / Can''t Lose Them', 'Lost / Hibernating')) AS segment
    FROM placed
), moves AS (
    SELECT coalesce(max(segment) FILTER (days_back = 90), 'Not yet a buyer') AS from_segment,
           max(segment) FILTER (days_back = 0) AS to_segment
    FROM segmented
    GROUP BY customer_id
)
SELECT from_segment, to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
FROM moves
GROUP BY from_segment, to_segment
