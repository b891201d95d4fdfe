WITH buyers AS (
    SELECT *, row_number() OVER (ORDER BY Frequency, customer_id) AS place, round(Monetary * 100) AS cents
    FROM @rfm_metrics
), with_edges AS (
    SELECT *,
           quantile_cont(Recency, [0.25, 0.5, 0.75]) OVER () AS recency_edges,
           quantile_cont(place, [0.25, 0.5, 0.75]) OVER () AS place_edges,
           quantile_cont(cents, [0.25, 0.5, 0.75]) OVER () AS cents_edges
    FROM buyers
)
SELECT customer_id, Recency, Frequency, Monetary,
       if(Recency IS NULL, NULL, 4 - len([e FOR e IN recency_edges IF e < Recency]))::INTEGER AS R_Score,
       (1 + len([e FOR e IN place_edges IF e < place]))::INTEGER AS F_Score,
       (1 + len([e FOR e IN cents_edges IF e < cents]))::INTEGER AS M_Score
FROM with_edges
