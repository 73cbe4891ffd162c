WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(['gender', 'city', 'registered_via'])::VARCHAR FROM members)
    UNPIVOT INCLUDE NULLS (x FOR attribute IN (COLUMNS(*)))
    UNION ALL
    SELECT 'is_churn', is_churn::VARCHAR FROM churn_labels
    UNION ALL
    SELECT *
    FROM (SELECT COLUMNS(* EXCLUDE (msno, transaction_date, membership_expire_date))::VARCHAR,
                 (plan_list_price::BIGINT - actual_amount_paid)::VARCHAR AS discount_amount
          FROM payments)
    UNPIVOT INCLUDE NULLS (x FOR attribute IN (COLUMNS(*))))
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY attribute) AS pct,
       row_number() OVER (PARTITION BY attribute ORDER BY row_count DESC, category)::INTEGER
           AS frequency_rank
FROM (SELECT attribute,
             coalesce(x, CASE WHEN attribute = 'gender' THEN 'NA' ELSE 'unknown' END) AS category,
             count(*) AS row_count
      FROM cells
      GROUP BY ALL)
