-- The male shares but for their intervals.
SELECT city, registered_via, count(*) FILTER (gender = 'male') AS males,
       count(*) FILTER (gender = 'female') AS females, 100 * males / count(*) AS male_pct
FROM members
WHERE bd > 10 AND bd < 100 AND gender IN ('male', 'female') AND city IS NOT NULL
  AND registered_via != 13
GROUP BY city, registered_via
