WITH cells AS MATERIALIZED (SELECT * FROM {numeric_feature_cells})
SELECT *, coalesce(r > 0.8, false) AS is_high
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS users,
             CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x)
                   AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x) THEN corr(a.x, b.x) END AS r
      FROM cells a
      JOIN cells b ON a.msno = b.msno AND a.feature < b.feature
      GROUP BY a.feature, b.feature)
