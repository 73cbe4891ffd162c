SELECT DISTINCT is_churn, bd, count(*) OVER (PARTITION BY is_churn, bd) AS users,
       count(*) OVER by_age AS users_up_to, cume_dist() OVER by_age AS ecdf
FROM members
JOIN churn_labels USING (msno)
WHERE bd > 0 AND bd < 100
WINDOW by_age AS (PARTITION BY is_churn ORDER BY bd)
