SELECT city, registered_via, count(*) AS users, quantile_cont(bd::DOUBLE, 0.5) AS median_age
FROM members
WHERE bd > 10 AND bd < 100 AND city IS NOT NULL AND registered_via IS NOT NULL
GROUP BY city, registered_via
