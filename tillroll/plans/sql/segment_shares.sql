SELECT Customer_Segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM @rfm_segments
WHERE Customer_Segment IS NOT NULL
GROUP BY Customer_Segment
ORDER BY customers DESC, Customer_Segment
