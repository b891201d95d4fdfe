SELECT *,
       CASE WHEN R_Score >= 3 THEN ['Nouveaux Acheteurs', 'Potentiels', 'Champions', 'Champions'][F_Score]
            WHEN R_Score < 3 THEN if(F_Score >= 3, 'À risque de churn', 'Clients Dormants')
       END AS Customer_Segment
FROM @rfm_scores
