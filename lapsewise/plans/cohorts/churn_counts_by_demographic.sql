-- The churn rates by demographic but for their intervals.
SELECT *, 100 * churners / users AS churn_pct,
       row_number() OVER (PARTITION BY attribute ORDER BY churners / users DESC, category)::INTEGER
           AS churn_rank
FROM (SELECT attribute, category, count(*) AS users, sum(is_churn)::BIGINT AS churners
      FROM (SELECT is_churn, COLUMNS(['gender', 'city', 'registered_via'])::VARCHAR
            FROM members
            JOIN churn_labels USING (msno))
      UNPIVOT (category FOR attribute IN (gender, city, registered_via))
      WHERE category != ''
      GROUP BY ALL)
