WITH users AS {churn_features_without_split},
inputs AS (
    SELECT msno, feature, coalesce(x, 0) AS x
    FROM (SELECT msno, COLUMNS(* EXCLUDE (msno, is_churn, method_flags))::DOUBLE, 1.0 AS intercept
          FROM users)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (msno))))
    UNION ALL
    SELECT msno, 'payment_method_id_' || unnest(range(1, 46)), unnest(method_flags) FROM users
    UNION ALL
    SELECT msno, feature, (feature = 'city_' || city)::INTEGER
    FROM users, linear_weights
    WHERE regexp_full_match(feature, 'city_(0|-?[1-9][0-9]*)'))
SELECT msno, margin, 1 / (1 + exp(least(-margin, 700))) AS probability,
       (margin > 0)::INTEGER AS prediction
FROM (SELECT msno, coalesce(sum(weight * (x - center) / nullif(spread, 0)), 0) AS margin
      FROM inputs
      LEFT JOIN linear_weights USING (feature)
      GROUP BY msno)
