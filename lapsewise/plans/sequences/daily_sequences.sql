WITH observed AS (
    SELECT msno, played_on - DATE '2016-07-01' AS step, list(total ORDER BY channel) AS channels
    FROM (SELECT msno, played_on, channel, sum(amount) AS total
          FROM {floored_member_logs}
          GROUP BY ALL)
    GROUP BY ALL)
SELECT msno, list(coalesce(channels, [0, 0, 0, 0, 0, 0, 0]) ORDER BY step) AS steps
FROM (SELECT msno, unnest(range(215)) AS step FROM (SELECT DISTINCT msno FROM observed))
LEFT JOIN observed USING (msno, step)
GROUP BY msno
