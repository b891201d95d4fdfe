SELECT *,
       CASE WHEN R_Score >= 3 THEN if(F_Score >= 3, 'Champions / Loyal Customers', 'New Customers / Potential')
            WHEN R_Score < 3 THEN if(F_Score >= 3, 'At Risk / Can''t Lose Them', 'Lost / Hibernating')
       END AS Customer_Segment
FROM @rfm_scores
